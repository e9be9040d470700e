"""The raw tweet feed: one headerless CSV record per line, parsed inside Spark.

A feed line holds ``tweet_id, user_id, text, geo_lat, geo_long, place_full_name,
place_id``. Fields are split at commas outside double quotes. A field that starts
with a quote runs to the next lone quote, doubled quotes inside stand for one
quote and newlines inside stay; a quote inside an unquoted field is literal; a
closing quote followed by anything but a comma or the line end makes the line
malformed. One trailing carriage return is removed first.

Parsing is two regular expressions evaluated by the JVM per line (a whole-line
match for well-formedness and a field extractor), so the feed is read, split and
validated in one narrow stage with no Python and no shuffle. Possessive
quantifiers keep the matcher linear on fields of many kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One CSV field: quoted (doubled quotes inside), unquoted (not starting with a quote), or empty.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
RECORD_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Applied to the line with a comma put in front, so that every field match
# consumes its comma and an empty first field is not skipped.
FIELD_PATTERN = rf",({_FIELD})"
# An integer field: optional minus sign and decimal digits (range checked by the cast).
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Column names of a typed feed record, in field order.
TWEET_FIELDS = ("tweet_id", "user_id", "text", "geo_lat", "geo_long", "place_full_name", "place_id")
INTEGER_FIELDS = ("tweet_id", "user_id", "geo_lat", "geo_long", "place_id")
# Quarantine reasons, in the order they are tested.
REASONS = ("blank", "fields", "number", "missing_id")


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(body: Column) -> Column:
    """Field texts of a record in order, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """Value of one raw field: outer quotes removed, doubled quotes undone; empty or missing is null."""
    quoted = raw.startswith('"')
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - F.lit(2)), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(raw), F.lit(""))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parse of each feed line.

    Adds ``_blank`` (empty once the carriage return is gone), ``_n_fields``
    (field count, -1 for a malformed line), ``_c0`` .. ``_c6`` (field values as
    strings, the best effort for malformed lines), the typed columns of
    ``TWEET_FIELDS`` (integers null when empty) and ``_bad_number`` (an integer
    field holds something that is not a bigint).
    """
    body = strip_carriage_return(F.col(line_col))
    raw = F.struct(body.alias("body"), body.rlike(RECORD_PATTERN).alias("valid"), raw_fields(body).alias("fields"))
    # Exploding one-element arrays keeps Spark from copying the extraction into every later use.
    parsed = lines.select("*", F.explode(F.array(raw)).alias("_raw"))
    fields = F.struct(
        (F.col("_raw.body") == F.lit("")).alias("blank"),
        F.when(F.col("_raw.valid"), F.size("_raw.fields")).otherwise(F.lit(-1)).alias("n_fields"),
        F.transform("_raw.fields", field_value).alias("values"),
    )
    parsed = parsed.select("*", F.explode(F.array(fields)).alias("_p"))
    values = F.col("_p.values")
    cols = [F.col("_p.blank").alias("_blank"), F.col("_p.n_fields").alias("_n_fields")]
    cols += [F.get(values, i).alias(f"_c{i}") for i in range(7)]
    for i, name in enumerate(TWEET_FIELDS):
        value = F.get(values, i)
        if name in INTEGER_FIELDS:
            cols.append(F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint")).alias(name))
        else:
            cols.append(value.alias(name))
    int_positions = F.array(*[F.lit(TWEET_FIELDS.index(n)) for n in INTEGER_FIELDS])
    bad = F.exists(
        int_positions,
        lambda i: F.get(values, i).isNotNull()
        & F.coalesce(~F.get(values, i).rlike(INTEGER_PATTERN) | F.get(values, i).try_cast("bigint").isNull(), F.lit(True)),
    )
    cols.append(bad.alias("_bad_number"))
    return parsed.select(*[c for c in lines.columns], *cols)


def reject_reason(parsed: DataFrame, require_ids: bool = True) -> Column:
    """First failed rule of a parsed line, or null for a loadable record.

    ``blank``: nothing on the line; ``fields``: not exactly seven fields or a
    malformed quote; ``number``: an integer field holds something else;
    ``missing_id``: tweet_id or user_id is empty (only with ``require_ids``).
    """
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n_fields") != 7, F.lit("fields"))
        .when(F.col("_bad_number"), F.lit("number"))
    )
    if require_ids:
        reason = reason.when(F.col("tweet_id").isNull() | F.col("user_id").isNull(), F.lit("missing_id"))
    return reason


def untyped_records(lines: DataFrame) -> DataFrame:
    """Every non-blank line as positional strings ``_c0`` .. ``_c6`` with its line_id."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("_blank")).select("line_id", *[f"_c{i}" for i in range(7)])


def typed_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid seven-field records with typed columns; malformed lines are dropped.

    Every integer column is validated, but ids may be empty (null).
    """
    parsed = parse_lines(lines)
    valid = reject_reason(parsed, require_ids=False).isNull()
    return parsed.where(valid).select(*keep, *TWEET_FIELDS)


def projected_text(lines: DataFrame) -> DataFrame:
    """Text of every non-blank line, checking nothing else (the third field, null when absent)."""
    parsed = parse_lines(lines)
    return parsed.where(~F.col("_blank")).select("line_id", F.col("_c2").alias("text"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line with its typed fields and ``reason`` (null when it loads)."""
    parsed = parse_lines(lines)
    return parsed.select(
        "line_id", "batch", "line", *TWEET_FIELDS, reject_reason(parsed, require_ids=True).alias("reason")
    )


def drop_malformed(lines: DataFrame, validate: str = "all") -> DataFrame:
    """Feed records with malformed lines dropped.

    ``validate="all"`` checks every field (``typed_records``);
    ``validate="projected"`` reads only the text and drops only blank lines
    (``projected_text``), as a CSV reader that validates just the selected
    column does.
    """
    if validate == "all":
        return typed_records(lines)
    if validate == "projected":
        return projected_text(lines)
    raise ValueError(f"validate must be 'all' or 'projected', not {validate!r}")
