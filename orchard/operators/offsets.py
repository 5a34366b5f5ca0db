"""Consumer positions over a partitioned message log kept as a table
(``topic, partition, offset, timestamp, key, value``).

``resume_positions`` says where a consumer group continues in each topic partition: its last
committed offset clamped to what the log still holds, or the reset policy when it has none.
``unread_messages`` replays the log from those positions.

Scale notes. Per-partition bounds and the latest saved offset are aggregates with one output
row per topic partition; the positions are stored once and the replay joins the log to them, so
the log is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.relational import latest_by
from orchard.session import materialize

PARTITION_KEYS = ["topic", "partition"]
MESSAGE_KEYS = ["topic", "partition", "offset"]
#: Offsets that one task compares with their neighbours at most when it looks for gaps.
OFFSETS_PER_BLOCK = 1_000_000


def log_bounds(log: DataFrame) -> DataFrame:
    """``(topic, partition, low_offset, high_offset)``: smallest offset and one past the largest."""
    return log.groupBy(*PARTITION_KEYS).agg(
        F.min("offset").alias("low_offset"), (F.max("offset") + 1).alias("high_offset")
    )


def current_commits(saved: DataFrame, group_id: str) -> DataFrame:
    """The group's latest commit per partition with its ``committed_at``; ties go to the larger offset."""
    mine = saved.where(F.col("group_id") == F.lit(group_id)).select(*PARTITION_KEYS, "committed_at", "offset")
    return latest_by(mine, PARTITION_KEYS, ["committed_at", "offset"], [])


def saved_positions(saved: DataFrame, group_id: str) -> DataFrame:
    """The offset of the group's latest commit per partition."""
    return current_commits(saved, group_id).select(*PARTITION_KEYS, F.col("offset").alias("saved_offset"))


def resume_positions(
    log: DataFrame,
    saved: DataFrame,
    group_id: str,
    reset: str = "earliest",
    ignore_saved: bool = False,
) -> DataFrame:
    """``(topic, partition, low_offset, high_offset, saved_offset, start_offset)`` per log partition.

    ``start = greatest(low, least(saved, high))``; without a saved offset (or with
    ``ignore_saved``) ``low`` for ``reset='earliest'`` and ``high`` for ``'latest'``, per partition.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    bounds = log_bounds(log)
    positions = bounds.join(saved_positions(saved, group_id), PARTITION_KEYS, "left")
    fallback = F.col("low_offset") if reset == "earliest" else F.col("high_offset")
    # least/greatest skip NULLs, so a missing saved offset is tested explicitly.
    clamped = F.greatest(F.col("low_offset"), F.least(F.col("saved_offset"), F.col("high_offset")))
    start = fallback if ignore_saved else F.when(F.col("saved_offset").isNull(), fallback).otherwise(clamped)
    return positions.select(
        *PARTITION_KEYS, "low_offset", "high_offset", "saved_offset", start.alias("start_offset")
    )


def unread_messages(
    log: DataFrame,
    saved: DataFrame,
    group_id: str,
    reset: str = "earliest",
    ignore_saved: bool = False,
) -> DataFrame:
    """Distinct log messages at or after the group's resume position in their partition.

    The position filter depends only on the message key, so it runs before the
    de-duplication and only unread messages are shuffled.
    """
    starts = materialize(resume_positions(log, saved, group_id, reset, ignore_saved).select(*PARTITION_KEYS, "start_offset"))
    return (
        log.join(starts, PARTITION_KEYS)
        .where(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
        .dropDuplicates(MESSAGE_KEYS)
    )


def missing_ranges(log: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Runs of offsets that a partition lacks between its smallest and largest: ``(topic, partition, from_offset, until_offset)``.

    Neighbouring offsets are compared in blocks, and then the blocks' ends with each other, so a task
    sorts one block or one row per block, never a whole partition.
    """
    offsets = log.select(*MESSAGE_KEYS, F.floor(F.col("offset") / block).alias("block"))

    def gaps(rows: DataFrame, groups: list[str], first: str, last: str) -> DataFrame:
        before = F.lag(last).over(Window.partitionBy(*groups).orderBy(first))
        return rows.select(*PARTITION_KEYS, (before + 1).alias("from_offset"), F.col(first).alias("until_offset")).where("from_offset < until_offset")

    inside = gaps(offsets, [*PARTITION_KEYS, "block"], "offset", "offset")
    ends = offsets.groupBy(*PARTITION_KEYS, "block").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    return inside.union(gaps(ends, PARTITION_KEYS, "low", "high"))


def lost_ranges(log: DataFrame, saved: DataFrame) -> DataFrame:
    """Per consumer group the runs of offsets that it had not read and that the log no longer holds.

    ``expired`` runs lie below the oldest message left, others are holes in the log. A group without a
    saved position in a partition starts at the oldest message, so only holes count for it.
    """
    bounds = log_bounds(log)
    mine = saved.select("group_id", *PARTITION_KEYS, "committed_at", "offset")
    commits = latest_by(mine, ["group_id", *PARTITION_KEYS], ["committed_at", "offset"], [])
    expired = commits.join(bounds, PARTITION_KEYS).where("offset < low_offset").select(
        "group_id", *PARTITION_KEYS, F.col("offset").alias("from_offset"), F.col("low_offset").alias("until_offset"), F.lit(True).alias("expired"))
    # Every group has every hole that its position has not passed, so the pairs are the result itself.
    holes = missing_ranges(log).crossJoin(saved.select("group_id").distinct()).join(
        commits.select("group_id", *PARTITION_KEYS, "offset"), ["group_id", *PARTITION_KEYS], "left")
    unread = holes.select("group_id", *PARTITION_KEYS, F.greatest("from_offset", "offset").alias("from_offset"), "until_offset", F.lit(False).alias("expired"))
    return expired.union(unread.where("from_offset < until_offset"))


def starting_offsets_json(positions: DataFrame) -> str:
    """The resume positions as a Kafka ``startingOffsets`` JSON map (one entry per partition)."""
    import json

    out: dict[str, dict[str, int]] = {}
    for row in positions.select(*PARTITION_KEYS, "start_offset").toLocalIterator():
        out.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(out)
