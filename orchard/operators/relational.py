"""Relational building blocks shared by the analytics: per-group top-k, named aggregates,
arg-max, and distributed global ranks and running sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import materialize

#: Rows that a task groups at once, on average.
ROWS_PER_TASK = 1_000_000

AGGREGATES = {
    "sum": F.sum,
    "avg": F.avg,
    "max": F.max,
    "min": F.min,
}


def aggregate_by_name(column: str | Column, strategy: str) -> Column:
    """The aggregate called ``strategy`` (``sum``, ``avg``, ``max`` or ``min``) of ``column``."""
    try:
        return AGGREGATES[strategy](column)
    except KeyError:
        raise ValueError(f"unknown aggregate {strategy!r}; expected one of {sorted(AGGREGATES)}") from None


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group under ``order_cols``, numbered 1..k in ``rank_col``.

    Filtering directly on ``row_number`` lets Spark plan a ``WindowGroupLimit``: each map task
    keeps only its k best rows per group before the shuffle, so a hot group never ships all of
    its rows to one task. ``order_cols`` must end with a unique tie-break for a repeatable
    answer.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row with the largest ``order`` tuple.

    Written as ``max(struct(order..., payload...))``: one aggregate with a partial (map-side)
    step, so a hot key is reduced in every task before the shuffle and no group is sorted whole.
    """
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in (*order, *payload)])


def tasks_for(spark: SparkSession, rows: int) -> int:
    """``spark.sql.shuffle.partitions``, or more if tasks would get over ``ROWS_PER_TASK`` of ``rows`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def deal_out(df: DataFrame, key: str | Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``key`` to tasks of ``ROWS_PER_TASK`` rows or fewer.

    For groups of few rows: Spark would group them in the tasks that read ``df`` before it shuffles them, which
    takes memory for nearly every row there and saves nothing. After this step groups that include ``key`` are
    whole in their task, whose memory does not grow with the table.
    """
    return df.repartition(tasks_for(df.sparkSession, rows), *([key] if isinstance(key, str) else key))


def smallest_distinct(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, one per key, for tables whose rows with equal
    keys are copies.

    A distributed top-n over the raw rows (each task keeps its n best) finds the n-th smallest
    distinct key; only if copies crowd it out is the limit doubled. The answer is then the rows
    at or below that key, de-duplicated: a filtered scan, not a de-duplication of the table.
    """
    limit = n
    while True:
        keys = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(limit).collect()]
        distinct = sorted(set(keys))
        if len(distinct) >= n or len(keys) < limit:
            break
        limit *= 2
    if not distinct:
        return df.limit(0)
    bound = distinct[min(n, len(distinct)) - 1]
    return df.where(F.col(key) <= F.lit(bound)).dropDuplicates([key]).orderBy(key).limit(n)


def _range_partitioned(df: DataFrame, order_cols: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_cols``, tag rows with their partition ``_pid`` and
    place ``_place`` in it (from 0) and checkpoint, so the layout is fixed for every later pass."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    # The id has the partition in its upper 31 bits and the row's place in the lower 33.
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return materialize(laid_out.select(*df.columns, F.shiftright("_id", 33).alias("_pid"), place.alias("_place")))


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order without moving them into one task.

    Rows are range-partitioned and checkpointed; each partition's row count (one small row per
    partition) gives its starting offset, to which a row adds its place in its own partition.
    ``order_cols`` must be a total order for the numbering to be repeatable.
    """
    laid_out = _range_partitioned(df, order_cols, num_partitions)
    offsets = _partition_offsets(laid_out, {"_n": F.count(F.lit(1))})
    return (
        laid_out.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_before_n") + F.col("_place") + 1)
        .drop("_pid", "_place", "_before_n")
    )


def global_running_sums(
    df: DataFrame,
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in ``order_cols`` order) for every ``value_cols`` c.

    Same layout as ``global_row_number``: per-partition totals become offsets, running sums are
    taken inside each partition. ``order_cols`` must be unique per row.
    """
    laid_out = _range_partitioned(df, order_cols, num_partitions)
    offsets = _partition_offsets(laid_out, {f"_{c}": F.sum(c) for c in value_cols})
    w = Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = laid_out.join(F.broadcast(offsets), "_pid")
    for c in value_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_before_{c}") + F.sum(c).over(w))
    return out.drop("_pid", "_place", *[f"_before_{c}" for c in value_cols])


def _partition_offsets(laid_out: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Exclusive prefix sums of per-partition totals: one row per partition id.

    The table has one row per partition, so its window runs over a bounded, tiny input.
    """
    per_part = laid_out.groupBy("_pid").agg(*[agg.alias(name) for name, agg in totals.items()])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_pid",
        *[F.coalesce(F.sum(name).over(w), F.lit(0)).alias(f"_before{name}") for name in totals],
    )
