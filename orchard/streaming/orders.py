"""Order-message stream jobs: exactly-once ingest into a table, offset audit, weekday and order
counts over event-time windows.

Exactly once. A message is identified by ``(topic, partition, offset)``. Each micro-batch is
de-duplicated, anti-joined against the keys already in the target table, and appended with its
``batch_id``. A replayed batch or a redelivered message therefore adds nothing, and a restart
resumes from the checkpoint. The table is partitioned by ``batch_id``. A small list of the offsets
that earlier batches hold says which partitions can hold copies; a batch of new messages reads none
of them. The audit of a batch is computed from the table rows carrying that batch id, so it
is the same on a replay, and is written after the batch's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.json_orders import decode_orders
from orchard.session import materialize
from orchard.sources.sinks import append_table, find_table, read_if_written
from orchard.streaming.counts import pane_counts, run_until_caught_up

MESSAGE_KEYS = ["topic", "partition", "offset"]
INGEST_COLUMNS = ["topic", "partition", "offset", "order_id", "user_id", "is_valid", "raw"]
INGEST_TRIGGER_SECONDS = 5
#: Batches whose offsets are listed as one range, which keeps the list short on a long-running stream.
BATCHES_LISTED = 1000


def decoded_ids(messages: DataFrame) -> DataFrame:
    """Messages reduced to their key, the two ids, validity and raw text of bad messages."""
    decoded = decode_orders(messages, keep=MESSAGE_KEYS)
    return decoded.select(*INGEST_COLUMNS)


def valid_records(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Decoded valid messages with ``keep`` columns (stream or batch)."""
    return decode_orders(messages, keep=keep).where("is_valid")


def offset_ranges(rows: DataFrame, batch_id: int) -> DataFrame:
    """``(batch_id, topic, partition, from_offset, until_offset, records)`` of distinct offsets."""
    return rows.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("records"),
    ).select(F.lit(batch_id).cast("long").alias("batch_id"), "topic", "partition", "from_offset", "until_offset", "records")


def listed_ranges(spark: SparkSession, table: str, ranges_dir: str, batch_id: int) -> DataFrame:
    """The offsets that the batches before ``batch_id`` hold, as the last of them listed them.

    A new checkpoint on an existing table finds no list and takes it from the table once.
    """
    listed = read_if_written(spark, f"{ranges_dir}/before={batch_id}")
    return batch_ranges(spark.table(table)) if listed is None else listed


def batch_ranges(rows: DataFrame) -> DataFrame:
    """Offset ranges of stored rows, one row per topic partition and ``BATCHES_LISTED`` batches."""
    span = F.floor(F.col("batch_id") / BATCHES_LISTED).alias("span")
    return rows.groupBy("topic", "partition", span).agg(
        F.min("offset").alias("from_offset"), F.max("offset").alias("last_offset"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of the same topic partition and span as one."""
    return ranges.groupBy("topic", "partition", "span").agg(
        F.min("from_offset").alias("from_offset"), F.max("last_offset").alias("last_offset"),
        F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))


def stored_between(stored: DataFrame, bounds: DataFrame, ranges: DataFrame, batch_id: int) -> DataFrame:
    """Rows of ``stored`` from the partitions that can hold offsets of ``bounds`` (topic, partition, lo, hi).

    Partitions and offsets are limited by literals, so that other partitions are not read and files of
    other offsets are skipped. The partition of ``batch_id`` is always among them, as the batch may be a replay.
    """
    overlap = (F.col("from_offset") <= F.col("hi")) & (F.col("last_offset") >= F.col("lo"))
    spans = ranges.join(bounds, ["topic", "partition"]).where(overlap).select("first_batch", "last_batch").distinct().collect()
    lo, hi = bounds.agg(F.min("lo"), F.max("hi")).first()
    batches = F.col("batch_id") == batch_id
    for first, last in spans:
        batches = batches | F.col("batch_id").between(first, last)
    return stored.where(batches & F.col("offset").between(lo, hi))


def ingest_batch_writer(table: str, ranges_dir: str, table_path: str | None = None, audit_dir: str | None = None,
                        after: Callable[[DataFrame, int], None] | None = None, decode: Callable[[DataFrame], DataFrame] = decoded_ids):
    """``foreachBatch`` function: exactly-once append of messages, then list and audit.

    ``decode`` gives the rows to store; they keep the messages' keys. ``after`` is called with the batch's offset bounds (topic, partition, lo, hi) once all is stored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = decode(batch).dropDuplicates(MESSAGE_KEYS).persist()
        try:
            bounds = materialize(rows.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))
            ranges = listed_ranges(spark, table, ranges_dir, batch_id) if find_table(spark, table, table_path) else None
            if not bounds.limit(1).count():
                if ranges is not None:
                    ranges.coalesce(1).write.mode("overwrite").parquet(f"{ranges_dir}/before={batch_id + 1}")
                return
            new = rows
            if ranges is not None:
                seen = stored_between(spark.table(table), bounds, ranges, batch_id)
                new = rows.join(seen.select(*MESSAGE_KEYS), MESSAGE_KEYS, "left_anti")
            append_table(new.withColumn("batch_id", F.lit(batch_id).cast("long")), table, table_path, ["batch_id"])
            written = spark.table(table).where(F.col("batch_id") == batch_id)
            listed = batch_ranges(written) if ranges is None else merged_ranges(ranges.unionByName(batch_ranges(written)))
            listed.coalesce(1).write.mode("overwrite").parquet(f"{ranges_dir}/before={batch_id + 1}")
            if audit_dir:
                offset_ranges(written, batch_id).write.mode("overwrite").parquet(f"{audit_dir}/batch_id={batch_id}")
            if after:
                after(bounds, batch_id)
        finally:
            rows.unpersist()

    return write


def ingest_stream(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    table_path: str | None = None,
    audit_dir: str | None = None,
    trigger_seconds: int = INGEST_TRIGGER_SECONDS,
    after: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run the ingest stream until it has caught up; returns the table's rows."""
    writer = ingest_batch_writer(table, f"{checkpoint}/batch_ranges", table_path, audit_dir, after)
    run_until_caught_up(messages, writer, checkpoint, "append", trigger_seconds)
    return messages.sparkSession.table(table)


def count_orders(messages: DataFrame, key: str, table: str, run: str) -> DataFrame:
    """Valid messages per 2-second pane and value of their field ``key``: ``pane_start, <key>, count``.

    Copies are told by the table of messages counted so far, not by the stream's memory, which stays empty
    however long the stream runs. Each batch's own counts go to ``<run>/panes/batch_id=<n>``. Those of late
    messages are corrections to earlier panes, so they count in full, however late; panes are summed over
    all batches. A restart on the same ``run`` goes on from there.
    """
    spark = messages.sparkSession

    def write_counts(_: DataFrame, batch_id: int) -> None:
        counts = pane_counts(spark.table(table).where(F.col("batch_id") == batch_id), "timestamp", key)
        counts.write.mode("overwrite").parquet(f"{run}/panes/batch_id={batch_id}")

    keep = lambda batch: valid_records(batch, [*MESSAGE_KEYS, "timestamp"]).where(F.col(key).isNotNull()).select(*MESSAGE_KEYS, "timestamp", key)
    writer = ingest_batch_writer(table, f"{run}/checkpoint/batch_ranges", f"{run}/counted", after=write_counts, decode=keep)
    run_until_caught_up(messages, writer, f"{run}/checkpoint", "append")
    counts = read_if_written(spark, f"{run}/panes")
    if counts is None:
        return spark.createDataFrame([], f"pane_start timestamp, {key} string, count long")
    return counts.groupBy("pane_start", key).agg(F.sum("count").alias("count"))


def save_positions(positions: DataFrame, group_id: str, positions_dir: str) -> None:
    """Append rows (topic, partition, offset, committed_at) to a group's saved positions.

    Each counts as later than the ``committed_at`` it comes with, whatever the clock says.
    """
    later = F.greatest(F.current_timestamp(), F.timestamp_micros(F.unix_micros("committed_at") + 1))
    positions.select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset", later.alias("committed_at")).coalesce(1).write.mode("append").parquet(positions_dir)


def position_saver(positions_dir: str, group_id: str, starts: DataFrame, log: DataFrame | None = None,
                   stored: Callable[[], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """Save a consumer group's position after each batch: the next offset to read in each topic partition.

    ``starts`` has the positions before the run (topic, partition, start_offset, committed_at). A source such
    as Kafka delivers a partition in order, so the position is one past the last offset read. An archive may
    deliver its files in any order: with its ``log`` and the ``stored`` messages given, the position never
    passes a message of the log that is not stored yet.
    """
    keys = ["topic", "partition"]
    known = {"at": starts.select(*keys, F.col("start_offset").alias("offset"), F.col("start_offset").alias("until"), "committed_at")}

    def save(bounds: DataFrame, batch_id: int) -> None:
        at = materialize(known["at"].join(bounds, keys, "full").select(
            *keys, F.coalesce("offset", "lo").alias("before"), F.greatest("until", F.col("hi") + 1).alias("until"), "committed_at"))
        position = F.col("until")
        if log is not None:
            first, last = at.agg(F.min("before"), F.max("until")).first()
            within = lambda rows: rows.select(*keys, "offset").where(F.col("offset").between(first, last - 1))
            unread = within(log).join(at, keys).where(F.col("offset").between(F.col("before"), F.col("until") - 1))
            missing = unread.join(within(stored()), [*keys, "offset"], "left_anti").groupBy(*keys).agg(F.min("offset").alias("missing"))
            at, position = at.join(missing, keys, "left"), F.coalesce("missing", "until")
        moved = materialize(at.select(*keys, "before", position.alias("offset"), "until", "committed_at"))
        save_positions(moved.where(F.col("offset") > F.col("before")), group_id, positions_dir)
        known["at"] = moved.drop("before")

    return save


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """All audit rows written by an ingest stream."""
    return spark.read.parquet(audit_dir).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "records"
    )
