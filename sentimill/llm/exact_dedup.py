"""Exact deduplication with the state of a stream.

Each document is reduced to the SHA-256 of its normalised text, its id and the
place its content can be read again (file and row). A stream of these rows feeds
a keyed state without expiry, held by RocksDB on the executors' disks and backed
up in the shared folder. The state keeps per digest the largest id seen, its
place and the number of copies, so later batches, or later runs on the same
``state`` folder, recognise text of any age. Where a digest was seen twice the
full texts are then compared; equal digests of different texts are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.tables import LOWER, UPPER, located, small_side, unused
from sentimill.storage import new_location, stored

# State on disk, without reserving space ahead: a store per partition would claim megabytes while empty.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: str) -> Column:
    """The text with A-Z lower-cased; null as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def update_state(spark: SparkSession, arriving: str, state: str, files_per_batch: int) -> DataFrame:
    """Run the fingerprint files of folder ``arriving`` that ``state`` has not seen through the keyed state.

    Returns the state: per digest ``keep`` (id and place of the copy that stays)
    and ``group_size``.
    """
    schema = spark.read.parquet(arriving).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arriving)
    kept = rows.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    changed = new_location(spark, "copies")

    def append(batch: DataFrame, _number: int) -> None:
        batch.write.mode("append").parquet(changed)

    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        writer = kept.writeStream.outputMode("update").option("checkpointLocation", state)
        query = writer.foreachBatch(append).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()
    # A digest is written again in every batch that adds copies; its counts and its kept id only grow.
    updates = spark.read.schema(kept.schema).parquet(changed)
    return updates.groupBy("digest").agg(F.max("keep").alias("keep"), F.max("group_size").alias("group_size"))


def find_copies(
    docs: DataFrame,
    *,
    id: str = "doc_id",
    text: str = "text",
    digest=sha256,
    files_per_batch: int = 1000,
) -> DataFrame:
    """One row per document: id, ``place``, ``digest``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest id stays; among rows that repeat that
    id, one of them; a null id loses to any other. An empty table gives no rows.
    ``docs`` must come from files, since a document's place in them identifies it;
    other columns are ignored. ``digest`` maps the normalised text to a binary key.
    """
    spark = docs.sparkSession
    placed = located(docs.select(F.col(id).alias("id"), F.col(text).alias("text")))
    rows = placed.select("id", F.col("_place").alias("place"), digest(normalised("text")).alias("digest"))
    folder = new_location(spark, "fingerprints")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    groups = stored(update_state(spark, folder, new_location(spark, "dedup-state"), files_per_batch), "copy-groups")

    # Full texts of every hit, compared by grouping: copies collapse before the shuffle.
    hits = stored(rows.join(groups.where("group_size > 1").select("digest"), "digest", "left_semi"), "copy-hits")
    bodies = placed.select(F.col("_place").alias("place"), normalised("text").alias("body"))
    hits = bodies.join(small_side(hits), "place")
    texts = hits.groupBy("digest", "body").agg(F.max(F.struct("id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    clashing = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    clashing = stored(clashing, "digest-clashes")
    found = rows.join(groups, "digest", "left")
    if not clashing.isEmpty():
        apart = hits.join(clashing, "digest", "left_semi").join(texts, ["digest", "body"]).drop("body")
        found = found.join(clashing, "digest", "left_anti").unionByName(apart)
    return found.select(
        F.col("id").alias(id),
        "place",
        "digest",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"),
    )


def drop_copies(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of equal texts; columns and texts unchanged."""
    place = unused(docs, "_place")
    dropped = find_copies(docs, id=id, text=text).where(~F.col("kept")).select(F.col("place").alias(place))
    return located(docs, place).join(small_side(stored(dropped, "copies-dropped")), place, "left_anti").select(*docs.columns)
