"""Share of happy and sad messages among those mentioning each topic.

A message mentions a topic when its text contains the topic, trimmed, as a substring;
case does not matter. All topics are searched at once: they form one automaton
(Aho-Corasick), sent to every task, that reads each text a single time however many
topics there are. The message table is scanned once and never shuffled, and the
counts per topic are combined map-side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimill.functions.text import lower_case

# Letters of topics that one automaton holds, about a hundred bytes of memory each; more topics take several.
AUTOMATON_LETTERS = 2_000_000


def clean_topics(topics: DataFrame) -> DataFrame:
    """(topic_id, topic, needle): the needle is the topic trimmed of white space, lower-cased."""
    needle = lower_case(F.regexp_replace(F.col("topic"), r"^\s+|\s+$", ""))
    return topics.select("topic_id", "topic", needle.alias("needle"))


def mentioned_topics(text: Column, topics: dict[str, list], id_type: T.DataType) -> Column:
    """Ids of the topics whose needle stands in the lower-cased ``text``; ``topics`` maps needles to ids."""
    everywhere = topics.get("", [])

    @F.pandas_udf(T.ArrayType(id_type))
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        needles = ahocorasick.Automaton()
        for needle, ids in topics.items():
            if needle:
                needles.add_word(needle, needle)
        needles.make_automaton()

        def found(text: str | None) -> list | None:
            if text is None:
                return None
            seen = {needle for _, needle in needles.iter(text)} if len(needles) else ()
            return [i for needle in seen for i in topics[needle]] + everywhere

        for texts in batches:
            yield texts.map(found)

    return search(text)


def topic_mentions(labeled: DataFrame, topics: DataFrame, text_col: str = "text", keep: Sequence[str] = ("label",)) -> DataFrame:
    """topic_id and the columns ``keep`` of the message for every (message, topic) mention."""
    cleaned = clean_topics(topics).where("needle IS NOT NULL").select("topic_id", "needle")
    automata = max(1, -(-(cleaned.agg(F.sum(F.length("needle"))).first()[0] or 0) // AUTOMATON_LETTERS))
    lowered = labeled.select(lower_case(F.col(text_col)).alias("_lower"), *keep)
    out = None
    for number in range(automata):
        ids = defaultdict(list)
        for row in cleaned.where(F.pmod(F.xxhash64("needle"), F.lit(automata)) == number).collect():
            ids[row["needle"]].append(row["topic_id"])
        mentioned = mentioned_topics(F.col("_lower"), dict(ids), topics.schema["topic_id"].dataType)
        part = lowered.select(F.explode(mentioned).alias("topic_id"), *keep)
        out = part if out is None else out.unionByName(part)
    return out


def topic_share(labeled: DataFrame, topics: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per topic: n mentions, happy_pct = 100 * happy / n, sad_pct = 100 - happy_pct.

    ``labeled`` holds the text and a 0/1 ``label``. Topics with no mention get
    n = 0 and null shares.
    """
    counts = topic_mentions(labeled, topics, text_col).groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("_happy")
    )
    # One row per mentioned topic, so no larger than the topic table checked above.
    counts = F.broadcast(counts)
    happy_pct = F.when(F.col("n") > 0, F.lit(100.0) * F.col("_happy") / F.col("n"))
    return (
        topics.select("topic_id", "topic")
        .join(counts, "topic_id", "left")
        .select(
            "topic_id",
            "topic",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            happy_pct.cast("double").alias("happy_pct"),
            (F.lit(100.0) - happy_pct).cast("double").alias("sad_pct"),
        )
    )


def topic_mood_by_day(labeled: DataFrame, topics: DataFrame, text_col: str = "text") -> DataFrame:
    """Per topic and day with mentions: their number, and the happy share of that week and the week before.

    ``labeled`` holds the text, a 0/1 ``label`` and the ``day``; messages without a day
    are left out. A week is the day and the six calendar days before it.
    """
    mentions = topic_mentions(labeled.where("day IS NOT NULL"), topics, text_col, ("label", "day"))
    daily = mentions.groupBy("topic_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_happy"))
    days = Window.partitionBy("topic_id").orderBy(F.unix_date("day"))

    def happy_pct(first: int, last: int) -> Column:
        week = days.rangeBetween(first, last)
        return F.lit(100.0) * F.sum("n_happy").over(week) / F.sum("n").over(week)

    moods = daily.select("*", happy_pct(-6, 0).alias("happy_pct_7d"), happy_pct(-13, -7).alias("happy_pct_before"))
    return topics.select("topic_id", "topic").join(moods, "topic_id")
