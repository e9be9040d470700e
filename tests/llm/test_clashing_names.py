"""Tables whose other columns bear the names of working columns, and text in scripts without spaces."""

from __future__ import annotations

from sentimill.llm import exact_dedup, line_dedup, near_dedup, source_mix
from tests.llm.conftest import prose

WORKING = ("_place", "_chunks", "_removed", "_found", "_copies", "place")


def test_working_columns_may_exist_already(table):
    passage = "\n".join(prose(k, 30) for k in range(4))
    rows = [(1, f"{prose(7, 40)}\n{passage}", "a", "k"), (2, f"{passage}\n{prose(8, 40)}", "b", "k"), (3, prose(9, 60), "a", "k"), (4, prose(9, 60), "b", "k")]
    schema = "doc_id long, text string, source string, kept string"
    docs = table([(*r, *WORKING) for r in rows], schema + "".join(f", {name} string" for name in WORKING))
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        kept = drop(docs)
        assert kept.columns == docs.columns and kept.count() == 3
        assert {r[4:] for r in kept.collect()} == {WORKING}
    cleaned = line_dedup.remove_repeats(docs)
    assert cleaned.columns == [*docs.columns, "n_chunks", "n_removed", "first_in"]
    assert {r["doc_id"]: r["text"] for r in cleaned.where("doc_id < 3").collect()} == {1: rows[0][1], 2: prose(8, 40)}
    mixed = source_mix.repeat_documents(docs, source_mix.mix_sources(docs))
    assert mixed.columns == [*docs.columns, "copy"] and {r[4:10] for r in mixed.collect()} == {WORKING}


def _chinese(seed: int, n: int) -> str:
    """``n`` made-up characters without spaces."""
    return "".join(chr(0x4E00 + (seed * 7919 + i * i * 31 + i * 17) % 5000) for i in range(n))


def test_repeats_in_text_without_spaces(table):
    long, short = _chinese(1, 2000), [_chinese(k, 400) for k in (2, 3, 4)]
    rows = [(i, f"{_chinese(100 + i, 90)}\n{long}\n{_chinese(200 + i, 90)}") for i in range(8)]
    rows += [(10 + i, "\n".join([_chinese(300 + i, 60), *short, _chinese(400 + i, 60)])) for i in range(8)]
    # A short line in common, and a long address, are no passages.
    rows += [(20 + i, f"{_chinese(500 + i, 200)}\n{_chinese(5, 30)}\nhttps://example.test/{'x' * 300}") for i in range(2)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(table(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and found[10] == rows[8][1]
    assert all(found[i] == f"{_chinese(100 + i, 90)}\n{_chinese(200 + i, 90)}" for i in range(1, 8))
    assert all(found[10 + i] == f"{_chinese(300 + i, 60)}\n{_chinese(400 + i, 60)}" for i in range(1, 8))
    assert [found[20], found[21]] == [rows[16][1], rows[17][1]]
