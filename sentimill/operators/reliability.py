"""How far each person who judges messages can be trusted, learned from the judgments alone.

People who mostly say what others say of the same messages are right more often, and
what they say then counts for more (Dawid and Skene's model with two classes). Both
sides are estimated in turn until they settle.

Messages with the same votes by the same people have the same chance, so the rounds run
over distinct ballots. A round is one Spark job: its tasks work out the chances of their
ballots and add up, person by person, what these say about the person. Only those sums
reach the driver, some hundred bytes for each person however much they judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.storage import stored

SUMS = ("happy_all", "happy_said", "sad_all", "sad_said")


class Trust(NamedTuple):
    """What is known of all people: how often each is right, and the share of happy messages."""

    people: np.ndarray
    happy_right: np.ndarray
    sad_right: np.ndarray
    happy_share: float


def _votes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ballot (by row), person and verdict of each vote."""
    ballots = batch.column("ballot")
    votes = ballots.flatten()
    owner = np.repeat(np.arange(len(ballots)), ballots.value_lengths().to_numpy(zero_copy_only=False))
    return owner, votes.field("annotator_id").to_numpy(zero_copy_only=False), votes.field("happy").to_numpy(zero_copy_only=False)


def _chances(trust: Trust | None, owner: np.ndarray, people: np.ndarray, happy: np.ndarray) -> np.ndarray:
    """The chance of being happy of each ballot's messages; before anything is known, the happy share of its votes."""
    if trust is None:
        return np.bincount(owner, happy) / np.bincount(owner)
    if not 0 < trust.happy_share < 1:
        return np.full(owner[-1] + 1, trust.happy_share)
    at = np.searchsorted(trust.people, people)
    happy_right, sad_right = trust.happy_right[at], trust.sad_right[at]
    said = np.log(np.where(happy, happy_right / (1 - sad_right), (1 - happy_right) / sad_right))
    odds = np.log(trust.happy_share / (1 - trust.happy_share)) + np.bincount(owner, said)
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def _next_trust(ballots: DataFrame, before: Trust | None, now: Trust | None) -> tuple[Trust, float]:
    """What follows from the chances under ``now``, and how far these moved from those under ``before``."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            owner, people, happy = _votes(batch)
            n, p = batch.column("messages").to_numpy(), _chances(now, owner, people, happy)
            moved = float(np.abs(p - _chances(before, owner, people, happy)).max())
            ids, person = np.unique(people, return_inverse=True)
            is_happy, is_sad = (n * p)[owner], (n * (1 - p))[owner]
            sums = [np.bincount(person, x) for x in (is_happy, is_happy * happy, is_sad, is_sad * ~happy)]
            # The row without a person sums up the messages themselves.
            totals = (float(n @ p), 0.0, float(n @ (1 - p)), 0.0)
            columns = [pa.array([*ids.tolist(), None], pa.int64()), *(pa.array([*s, t]) for s, t in zip(sums, totals, strict=True))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([moved] * (len(ids) + 1))], ["person", *SUMS, "moved"])

    parts = ballots.mapInArrow(add_up, f"person bigint, {', '.join(f'{c} double' for c in SUMS)}, moved double")
    everyone, *rows = parts.groupBy("person").agg(*(F.sum(c) for c in SUMS), F.max("moved")).orderBy(F.asc_nulls_first("person")).collect()
    people = np.array([r[0] for r in rows])
    happy_all, happy_said, sad_all, sad_said = np.array([r[1:5] for r in rows]).T
    trust = Trust(people, (1 + happy_said) / (2 + happy_all), (1 + sad_said) / (2 + sad_all), everyone[1] / (everyone[1] + everyone[3]))
    return trust, everyone[5]


def estimate_trust(votes: DataFrame, tolerance: float = 1e-6) -> tuple[DataFrame, DataFrame]:
    """(people, messages) from ``votes``: tweet_id, annotator_id and the boolean ``happy``, one row per person and tweet.

    People have ``votes``, ``happy_right`` and ``sad_right``; messages have the
    ``chance`` of being happy. The rounds end when no chance moves by more than
    ``tolerance``. Without votes both tables are empty.
    """
    ballot = F.sort_array(F.collect_list(F.struct("annotator_id", "happy"))).alias("ballot")
    messages = stored(votes.groupBy("tweet_id").agg(ballot), "votes-by-message")
    ballots = stored(messages.groupBy("ballot").agg(F.count(F.lit(1)).alias("messages")), "ballots")
    schema = "annotator_id bigint, happy_right double, sad_right double"
    if ballots.isEmpty():
        trust, rows = None, []
    else:
        before, (trust, _) = None, _next_trust(ballots, None, None)
        while True:
            new, moved = _next_trust(ballots, before, trust)
            if moved <= tolerance:
                break
            before, trust = trust, new
        rows = list(zip(*(x.tolist() for x in trust[:3]), strict=True))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column("tweet_id"), pa.array(_chances(trust, *_votes(batch)))], ["tweet_id", "chance"])

    counts = votes.groupBy("annotator_id").agg(F.count(F.lit(1)).alias("votes"))
    people = counts.join(votes.sparkSession.createDataFrame(rows, schema), "annotator_id")
    return people, messages.mapInArrow(judge, "tweet_id bigint, chance double")
