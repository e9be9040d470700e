"""Parsing the raw CSV feed: fields, quotes, validation and quarantine reasons."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sentimill.plans import feed as feed_plans
from sentimill.sources import feed
from sentimill.sources.tables import read_table

# Made-up feed lines covering each parsing rule.
LINES = [
    (1, "b1", "1,10,so happy,45,9,Milan,7"),
    (2, "b1", "2,11,sad day,45.46,9.19,Milan,7"),
    (3, "b1", "x,12,bad id,1,1,Rome,7"),
    (4, "b1", "4,13,short"),
    (5, "b1", "5,14,long,1,1,Rome,7,extra"),
    (6, "b1", "6,15,,1,1,Rome,7"),
    (7, "b2", ""),
    (8, "b2", "\r"),
    (9, "b2", 'tweet_id,user_id,text,geo_lat,geo_long,place_full_name,place_id'),
    (10, "b2", '10,16,"a ""quoted"", text\nwith newline",,,"Place, Kind",8\r'),
    (11, "b2", ',17,no id,,,,'),
    (12, "b2", '12,,no user,,,,'),
    (13, "b2", '13,18,"bad"quote,,,,'),
    (14, "b2", '1.2e18,19,sci,,,,'),
    (15, "b2", 'null,20,word,,,,'),
    (16, "b2", '16,21,it"s literal,,,,'),
    (17, "b2", '99999999999999999999,22,too big,,,,'),
    (18, "b2", '-5,23,  spaced  ,,,,'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, batch string, line string")


def test_reasons(spark):
    got = {r["line_id"]: r["reason"] for r in feed.classify_lines(_lines(spark)).collect()}
    assert got == {
        1: None, 2: "number", 3: "number", 4: "fields", 5: "fields", 6: None, 7: "blank", 8: "blank",
        9: "number", 10: None, 11: "missing_id", 12: "missing_id", 13: "fields", 14: "number",
        15: "number", 16: None, 17: "number", 18: None,
    }


def test_typed_values(spark):
    rows = {r["line_id"]: r for r in feed.typed_records(_lines(spark)).collect()}
    assert set(rows) == {1, 6, 10, 11, 12, 16, 18}
    assert rows[6]["text"] is None
    assert rows[10]["text"] == 'a "quoted", text\nwith newline'
    assert rows[10]["place_full_name"] == "Place, Kind" and rows[10]["place_id"] == 8
    assert rows[10]["geo_lat"] is None
    assert rows[11]["tweet_id"] is None
    assert rows[16]["text"] == 'it"s literal'
    assert rows[18]["tweet_id"] == -5 and rows[18]["text"] == "  spaced  "


def test_untyped_and_projected(spark):
    untyped = {r["line_id"]: r for r in feed.untyped_records(_lines(spark)).collect()}
    assert 7 not in untyped and 8 not in untyped
    assert untyped[9]["_c0"] == "tweet_id"
    assert untyped[4]["_c2"] == "short" and untyped[4]["_c3"] is None
    assert untyped[5]["_c6"] == "7"
    projected = {r["line_id"]: r["text"] for r in feed.projected_text(_lines(spark)).collect()}
    assert len(projected) == len(LINES) - 2
    assert projected[2] == "sad day" and projected[6] is None


def _fields_by_hand(line: str):
    """Splitter written straight from the feed rules (None when malformed)."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def _reason_by_hand(line: str):
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "blank"
    fields = _fields_by_hand(line)
    if fields is None or len(fields) != 7:
        return "fields"
    for idx in (0, 1, 3, 4, 6):
        v = fields[idx]
        if v != "":
            digits = v[1:] if v.startswith("-") else v
            if not (digits.isascii() and digits.isdigit()) or not -(2**63) <= int(v) < 2**63:
                return "number"
    if fields[0] == "" or fields[1] == "":
        return "missing_id"
    return None


def test_feed_table_against_hand_parser(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        lines = read_table(spark, data_dir, "tweet_lines")
        got = {r["line_id"]: r["reason"] for r in feed.classify_lines(lines).select("line_id", "reason").collect()}
        want = {r["line_id"]: _reason_by_hand(r["line"]) for r in lines.select("line_id", "line").collect()}
        assert got == want
        assert Counter(got.values())[None] > 0


def test_batch_counts_law(spark, mid_dir):
    counts = feed_plans.feed_batch_counts(spark, mid_dir)
    bad = counts.where(F.col("lines") != F.col("valid") + F.col("blank") + F.col("fields") + F.col("number") + F.col("missing_id"))
    assert bad.count() == 0
    total = counts.agg(F.sum("lines")).first()[0]
    assert total == read_table(spark, mid_dir, "tweet_lines").count()


def test_ingest_is_idempotent(spark, scratch):
    lines = _lines(spark)
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    first, q1 = feed_plans.ingest_lines(spark, lines, table, quarantine)
    again, q2 = feed_plans.ingest_lines(spark, lines, table, quarantine)
    assert sorted(first.collect()) == sorted(again.collect())
    assert q1.count() == q2.count() == 13
    # A later line for a loaded tweet does not replace the earlier (smaller line_id) version.
    late = spark.createDataFrame([(100, "b3", "1,10,replayed later,,,,")], "line_id long, batch string, line string")
    third, _ = feed_plans.ingest_lines(spark, late, table, quarantine)
    row = third.where("tweet_id = 1").first()
    assert row["line_id"] == 1 and row["text"] == "so happy"
    # An earlier line arriving late does replace it.
    early = spark.createDataFrame([(0, "b0", "1,10,earliest,,,,")], "line_id long, batch string, line string")
    fourth, _ = feed_plans.ingest_lines(spark, early, table, quarantine)
    assert fourth.where("tweet_id = 1").first()["text"] == "earliest"
    assert fourth.count() == third.count()


def test_fields_against_hand_parser(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        lines = read_table(spark, data_dir, "tweet_lines")
        got = {r["line_id"]: tuple(r[f"_c{i}"] for i in range(7)) for r in feed.untyped_records(lines).collect()}
        checked = 0
        for r in lines.select("line_id", "line").collect():
            body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            fields = _fields_by_hand(body)
            if body == "" or fields is None:
                continue
            want = tuple((fields[i] if i < len(fields) and fields[i] != "" else None) for i in range(7))
            assert got[r["line_id"]] == want, r["line"]
            checked += 1
        assert checked > 0
        typed = {r["line_id"]: r for r in feed.typed_records(lines).collect()}
        for line_id, row in typed.items():
            fields = got[line_id]
            assert row["text"] == fields[2] and row["place_full_name"] == fields[5]
            assert row["tweet_id"] == (int(fields[0]) if fields[0] is not None else None)


def test_ingest_resumes_after_a_stop(spark, scratch):
    from sentimill.sources.versioned import VersionedTable

    lines = _lines(spark)
    table, quarantine = f"{scratch}/t", f"{scratch}/q"
    # A run that stopped after writing its data but before committing it leaves
    # an attempt folder that readers must ignore.
    valid, _ = feed_plans.split_feed(lines)
    valid.limit(2).write.parquet(f"{table}/version=1/attempt=stopped")
    assert VersionedTable(spark, table).read() is None
    typed, quarantined = feed_plans.ingest_lines(spark, lines, table, quarantine)
    assert typed.count() == valid.select("tweet_id").distinct().count()
    # A stop between the two commits: rerunning converges to the same tables.
    again, _ = feed_plans.ingest_lines(spark, lines, table, quarantine)
    assert sorted(again.collect()) == sorted(typed.collect())
    assert VersionedTable(spark, table).read().count() == typed.count()
    assert quarantined.count() == VersionedTable(spark, quarantine).read().count()


def test_drop_malformed_modes(spark):
    lines = _lines(spark)
    assert feed.drop_malformed(lines).count() == feed.typed_records(lines).count()
    assert feed.drop_malformed(lines, "projected").count() == len(LINES) - 2
    try:
        feed.drop_malformed(lines, "some")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown validation mode must be refused")


def test_trailing_line_break_is_no_part_of_a_record(spark):
    # Lines made up for the test: an integer, and a closing quote, followed by a line break.
    lines = spark.createDataFrame([(1, "1,2,x,,,,7\n"), (2, '1,2,x,,,,"7"\n'), (3, "1,2,x,,,,7")], "line_id bigint, line string")
    kept = feed.typed_records(lines, keep=("line_id",)).select("line_id").collect()
    assert [r[0] for r in kept] == [3]
