"""Streaming counts: running word totals and event-time window counts.

Window counts are kept as counts per 2-second *pane* (the slide), and a window of length L is
the sum of its L / slide panes. A record then touches one state row instead of L / slide of
them (150 for a 5-minute window sliding every 2 s), and the expansion to windows happens once,
on the final (already aggregated) pane table, after the last shuffle.

Outputs are written by ``foreachBatch`` into one folder per batch id (``<out>/batch_id=<n>``),
overwritten if the batch is replayed, so a retry never doubles anything. Progress and state are
in the query's checkpoint; restarting on the same checkpoint resumes where it stopped.

Late data: no watermark is set by default, so late records count in full, however late, and pane
state is kept for the life of the query. Pass ``watermark`` to bound state; records older than
the watermark are then dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PANE_SECONDS = 2
#: Length of time whose windows of one key are summed in one task.
SECTION_SECONDS = 3600


def single_space_words(text_col: str = "value") -> Column:
    """Words of a line split at every single space, empty pieces dropped (tabs stay inside words)."""
    return F.explode(F.filter(F.split(F.col(text_col), " ", -1), lambda t: F.length(t) > 0))


def batch_folder_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<out_dir>/batch_id=<n>`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def text_batch_writer(out_dir: str, line: Column) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch as text lines (the string ``line``) to
    ``<out_dir>/batch_id=<n>``, overwritten if the batch is replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(line.alias("value")).write.mode("overwrite").text(f"{out_dir}/batch_id={batch_id}")

    return write


def start_preview(df: DataFrame, output_mode: str = "update", rows: int = 10, table: str | None = None,
                  trigger_seconds: int = PANE_SECONDS, checkpoint: str | None = None) -> StreamingQuery:
    """Show each micro-batch's rows as it completes.

    Prints ``rows`` rows per batch on the console, or, with ``table``, keeps the output in an
    in-memory table of that name for inspection with ``spark.table``. Returns the running query.
    """
    writer = df.writeStream.outputMode(output_mode).trigger(processingTime=f"{trigger_seconds} seconds")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if table:
        return writer.format("memory").queryName(table).start()
    return writer.format("console").option("numRows", str(rows)).option("truncate", "false").start()


def run_until_caught_up(
    df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger_seconds: int = PANE_SECONDS,
) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink on a processing-time trigger, wait until every
    available input is processed, then stop. Returns the stopped query (for its progress)."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def running_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Totals per word since the query started (run in ``complete`` mode)."""
    return lines.select(single_space_words(text_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def latest_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of the newest batch folder under ``out_dir`` (a complete-mode result)."""
    log = spark.read.parquet(out_dir)
    newest = log.select(F.max("batch_id")).scalar()
    return log.where(F.col("batch_id") == newest).drop("batch_id")


def pane_counts(
    events: DataFrame,
    time_col: str,
    key_col: str,
    pane_seconds: int = PANE_SECONDS,
    watermark: str | None = None,
) -> DataFrame:
    """Records per (pane, key): ``pane_start, <key_col>, count`` (run in ``update`` mode)."""
    if watermark:
        events = events.withWatermark(time_col, watermark)
    return events.groupBy(F.window(time_col, f"{pane_seconds} seconds").alias("pane"), key_col).agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.col("pane.start").alias("pane_start"), key_col, "count")


def current_pane_counts(spark: SparkSession, out_dir: str, key_col: str) -> DataFrame:
    """Fold an update-mode log of pane counts: the value from the latest batch wins."""
    log = spark.read.parquet(out_dir)
    return log.groupBy("pane_start", key_col).agg(F.max_by("count", "batch_id").alias("count"))


def panes_to_windows(panes: DataFrame, key_col: str, window_seconds: int, slide_seconds: int = PANE_SECONDS) -> DataFrame:
    """Sum pane counts into windows ``[s, s + window)`` for every ``s`` a multiple of the slide.

    A pane raises the count of the first window that holds it and lowers that of the first one after it.
    Only these changes are shuffled; each key's running sum of them gives the windows from one change to
    the next. Time is cut into sections, so that a frequent key is summed in many tasks; a pane whose
    windows cross the border of a section starts anew behind it.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    slide, length = slide_seconds * 1_000_000, window_seconds * 1_000_000
    at = F.unix_micros("pane_start")
    if length == slide:
        return panes.select(F.col("pane_start").alias("window_start"), F.timestamp_micros(at + length).alias("window_end"), key_col, "count")
    section_length = -(-max(SECTION_SECONDS * 1_000_000, length) // slide) * slide
    section_of = lambda t: F.floor(t / section_length)
    spans = panes.select(key_col, "count", (at - length + slide).alias("first"), (at + slide).alias("after")).withColumn(
        "section", F.explode(F.sequence(section_of(F.col("first")), section_of(F.col("after") - slide))))
    begin = F.col("section") * section_length
    change = lambda t, n: F.struct(t.alias("at"), n.alias("change"))
    changes = spans.select(key_col, "section", F.explode(F.array(
        change(F.greatest("first", begin), F.col("count")), change(F.least("after", begin + section_length), -F.col("count")))).alias("c"))
    summed = changes.groupBy(key_col, "section", "c.at").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy(key_col, "section").orderBy("at")
    steps = summed.select(key_col, "at", F.lead("at").over(in_order).alias("until"), F.sum("change").over(in_order).alias("count")).where("count > 0")
    starts = F.explode(F.sequence("at", F.col("until") - slide, F.lit(slide))).alias("s")
    return steps.select(key_col, "count", starts).select(
        F.timestamp_micros("s").alias("window_start"), F.timestamp_micros(F.col("s") + length).alias("window_end"), key_col, "count")
