"""Stream and message-log jobs over ``socket_lines``, ``order_messages`` and ``saved_offsets``.

The stream jobs replay the archived tables through Structured Streaming (a Parquet file source
stands in for the socket and Kafka sources, which have the same columns), run until they have
caught up and return their final result. Checkpoints and outputs go to a new folder under the
session's checkpoint root for every run.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.json_orders import decode_orders
from orchard.operators import offsets as off
from orchard.operators.reconcile import reconcile_orders
from orchard.session import materialize, run_folder
from orchard.sources.sinks import find_table, read_if_written
from orchard.sources.tables import read_table, table_path
from orchard.streaming import counts as sc
from orchard.streaming import orders as so

GROUP_ID = "order-ingest"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages", ["topic", "partition", "offset", "timestamp", "key", "value"])


# ---------------------------------------------------------------- batch jobs on the message log


def order_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded into seven text fields, bad ones flagged and kept raw."""
    messages = _messages(spark, data_dir).dropDuplicates(off.MESSAGE_KEYS)
    return decode_orders(messages, keep=["topic", "partition", "offset", "timestamp"])


def order_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: distinct messages that are not one JSON object, with their raw text."""
    decoded = order_message_decode(spark, data_dir)
    return decoded.where(~F.col("is_valid")).select("topic", "partition", "offset", "timestamp", "raw")


def order_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders missing from the message log or from the orders table, and fields on which they disagree."""
    columns = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day"]
    orders = read_table(spark, data_dir, "basket_orders", columns).dropDuplicates(["order_id"])
    return reconcile_orders(order_message_decode(spark, data_dir), orders)


def resume_offsets(spark: SparkSession, data_dir: str, group_id: str = GROUP_ID, reset: str = "earliest",
                   ignore_saved: bool = False) -> DataFrame:
    """Where the consumer group resumes in each topic partition."""
    saved = read_table(spark, data_dir, "saved_offsets")
    return off.resume_positions(_messages(spark, data_dir), saved, group_id, reset, ignore_saved)


def resume_unread_messages(spark: SparkSession, data_dir: str, group_id: str = GROUP_ID,
                           reset: str = "earliest") -> DataFrame:
    """The archived messages the consumer group has not read yet."""
    saved = read_table(spark, data_dir, "saved_offsets")
    return off.unread_messages(_messages(spark, data_dir), saved, group_id, reset)


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-loss report: the messages that each consumer group had not read and no longer can."""
    return off.lost_ranges(_messages(spark, data_dir), read_table(spark, data_dir, "saved_offsets"))


# ---------------------------------------------------------------- stream jobs


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a stream, stored as one file or as a folder of files.

    A file source reads folders; the last letter in brackets makes the path a pattern, which may
    match either.
    """
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{table_path(data_dir, name)[:-1]}[t]")


def socket_running_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running word totals over streamed lines; each batch's full totals go to its own folder."""
    run = run_dir or run_folder(spark, "running_word_count")
    lines = _stream(spark, data_dir, "socket_lines").select("value")
    sc.run_until_caught_up(
        sc.running_word_counts(lines), sc.batch_folder_writer(f"{run}/totals"), f"{run}/checkpoint", "complete"
    )
    return sc.latest_batch(spark, f"{run}/totals")


def socket_sliding_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Word counts per 10-second window sliding every 2 seconds, by the sender's time."""
    run = run_dir or run_folder(spark, "sliding_word_count")
    words = _stream(spark, data_dir, "socket_lines").select("sent_at", sc.single_space_words("value").alias("word"))
    sc.run_until_caught_up(
        sc.pane_counts(words, "sent_at", "word"), sc.batch_folder_writer(f"{run}/panes"), f"{run}/checkpoint"
    )
    return sc.panes_to_windows(sc.current_pane_counts(spark, f"{run}/panes", "word"), "word", 10)


def _order_panes(spark: SparkSession, data_dir: str, key: str, run: str) -> DataFrame:
    return so.count_orders(_stream(spark, data_dir, "order_messages"), key, f"{_run_database(spark, run)}.counted", run)


def order_dow_tumbling_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Orders per weekday in each 2-second interval; each batch's updates land in its own folder."""
    run = run_dir or run_folder(spark, "dow_tumbling")
    return sc.panes_to_windows(_order_panes(spark, data_dir, "order_dow", run), "order_dow", sc.PANE_SECONDS)


def order_dow_sliding_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Orders per weekday in 5-minute windows sliding every 2 seconds."""
    run = run_dir or run_folder(spark, "dow_sliding")
    return sc.panes_to_windows(_order_panes(spark, data_dir, "order_dow", run), "order_dow", 300)


def order_id_sliding_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Messages per order id in 5-minute windows sliding every 2 seconds."""
    run = run_dir or run_folder(spark, "order_id_sliding")
    return sc.panes_to_windows(_order_panes(spark, data_dir, "order_id", run), "order_id", 300)


def _run_database(spark: SparkSession, run: str) -> str:
    """The run's own database; a later call with the same folder finds it again."""
    name = f"orchard_run_{hashlib.sha256(run.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{run}/db'")
    return name


def _ingest(spark: SparkSession, data_dir: str, run: str, audit: bool) -> tuple[DataFrame, str]:
    table = f"{_run_database(spark, run)}.order_test"
    rows = so.ingest_stream(
        _stream(spark, data_dir, "order_messages"),
        table,
        f"{run}/checkpoint",
        table_path=f"{run}/order_test",
        audit_dir=f"{run}/audit" if audit else None,
    )
    return rows, table


def orders_stream_to_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream messages into table ``order_test`` exactly once; returns the table's rows."""
    run = run_dir or run_folder(spark, "order_ingest")
    rows, _ = _ingest(spark, data_dir, run, audit=False)
    return rows.select(*so.INGEST_COLUMNS)


def offset_range_audit(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The offset range each ingest batch consumed from each topic partition."""
    run = run_dir or run_folder(spark, "offset_audit")
    _ingest(spark, data_dir, run, audit=True)
    return so.read_audit(spark, f"{run}/audit")


def order_group_ingest_job(spark: SparkSession, data_dir: str, run_dir: str | None = None, group_id: str = GROUP_ID) -> DataFrame:
    """Store the messages that a consumer group has not read yet and save its new positions.

    Per topic partition: where the run started, the position saved after it and the messages it stored.
    Positions are saved in ``positions`` of the run's folder after each batch. A later call with the same
    folder goes on from there with a checkpoint of its own, whatever became of the last run.
    """
    run = run_dir or run_folder(spark, "group_ingest")
    table, path, positions = f"{_run_database(spark, run)}.group_messages", f"{run}/group_messages", f"{run}/positions"
    log = _messages(spark, data_dir)
    columns = ["group_id", *off.PARTITION_KEYS, "offset", "committed_at"]

    def commits() -> DataFrame:
        saved = read_table(spark, data_dir, "saved_offsets", columns)
        own = read_if_written(spark, positions)
        return saved if own is None else saved.unionByName(own)

    saved = commits()
    latest = off.current_commits(saved, group_id).select(*off.PARTITION_KEYS, "committed_at")
    starts = materialize(off.resume_positions(log, saved, group_id).join(latest, off.PARTITION_KEYS, "left"))
    moved = starts.where(~F.col("saved_offset").eqNullSafe(F.col("start_offset")))  # no position yet, or one outside the log
    so.save_positions(moved.select(*off.PARTITION_KEYS, F.col("start_offset").alias("offset"), "committed_at"), group_id, positions)
    unread = _stream(spark, data_dir, "order_messages").join(starts.select(*off.PARTITION_KEYS, "start_offset"), off.PARTITION_KEYS)
    checkpoint = f"{run}/checkpoints/{uuid.uuid4().hex[:12]}"
    save = so.position_saver(positions, group_id, starts, log, lambda: spark.table(table))
    so.run_until_caught_up(
        unread.where("offset >= start_offset").drop("start_offset"),
        so.ingest_batch_writer(table, f"{checkpoint}/batch_ranges", path, after=save),
        checkpoint, "append", so.INGEST_TRIGGER_SECONDS)
    after = off.resume_positions(log, commits(), group_id).select(*off.PARTITION_KEYS, F.col("start_offset").alias("next_offset"))
    stored = spark.table(table).select(*off.MESSAGE_KEYS) if find_table(spark, table, path) else log.select(*off.MESSAGE_KEYS).limit(0)
    counts = stored.join(starts.select(*off.PARTITION_KEYS, "start_offset"), off.PARTITION_KEYS).where("offset >= start_offset").groupBy(
        *off.PARTITION_KEYS).agg(F.count("*").alias("n"))
    return starts.join(after, off.PARTITION_KEYS).join(counts, off.PARTITION_KEYS, "left").select(
        *off.PARTITION_KEYS, "start_offset", "next_offset", F.coalesce("n", F.lit(0)).alias("n_messages"))


# Expected-result SQL (DuckDB dialect) for the batch jobs and the final results of the stream jobs.
DECODE_CTE = """
m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", value FROM order_messages),
dm AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false) AS ok FROM m),
dec AS (SELECT topic, "partition", "offset", "timestamp",
  json_extract_string(CASE WHEN ok THEN value END, '$.order_id') AS order_id,
  json_extract_string(CASE WHEN ok THEN value END, '$.user_id') AS user_id,
  json_extract_string(CASE WHEN ok THEN value END, '$.eval_set') AS eval_set,
  json_extract_string(CASE WHEN ok THEN value END, '$.order_number') AS order_number,
  json_extract_string(CASE WHEN ok THEN value END, '$.order_dow') AS order_dow,
  json_extract_string(CASE WHEN ok THEN value END, '$.hour') AS hour,
  json_extract_string(CASE WHEN ok THEN value END, '$.day') AS day,
  ok AS is_valid, CASE WHEN NOT ok THEN value END AS raw FROM dm)
"""
ORDER_MESSAGE_DECODE_SQL = f"WITH {DECODE_CTE} SELECT * FROM dec"
ORDER_BAD_RECORDS_SQL = f'WITH {DECODE_CTE} SELECT topic, "partition", "offset", "timestamp", raw FROM dec WHERE NOT is_valid'
ORDERS_STREAM_TO_TABLE_SQL = (
    f'WITH {DECODE_CTE} SELECT topic, "partition", "offset", order_id, user_id, is_valid, raw FROM dec'
)
ORDER_LOG_RECONCILIATION_SQL = f"""WITH {DECODE_CTE},
v AS (SELECT *, CAST(TRY_CAST(order_id AS DOUBLE) AS BIGINT) AS oid FROM dec
      WHERE is_valid AND TRY_CAST(order_id AS DOUBLE) = floor(TRY_CAST(order_id AS DOUBLE))),
o AS (SELECT DISTINCT * FROM basket_orders),
j AS (SELECT coalesce(v.oid, o.order_id) AS order_id, v.oid IS NOT NULL AS sent, o.order_id IS NOT NULL AS stored,
  stored AND v.user_id IS NOT NULL AND (TRY_CAST(v.user_id AS DOUBLE) = o.user_id) IS NOT TRUE AS w1,
  stored AND v.eval_set IS NOT NULL AND v.eval_set <> o.eval_set AS w2,
  stored AND v.order_number IS NOT NULL AND (TRY_CAST(v.order_number AS DOUBLE) = o.order_number) IS NOT TRUE AS w3,
  stored AND v.order_dow IS NOT NULL AND (TRY_CAST(v.order_dow AS DOUBLE) = o.order_dow) IS NOT TRUE AS w4,
  stored AND v.hour IS NOT NULL AND (TRY_CAST(v.hour AS DOUBLE) = o.order_hour_of_day) IS NOT TRUE AS w5
  FROM v FULL JOIN o ON v.oid = o.order_id)
SELECT order_id, COUNT(*) FILTER (sent) AS n_messages, bool_or(stored) AS in_table,
  list_filter([CASE WHEN bool_or(w1) THEN 'user_id' END, CASE WHEN bool_or(w2) THEN 'eval_set' END,
               CASE WHEN bool_or(w3) THEN 'order_number' END, CASE WHEN bool_or(w4) THEN 'order_dow' END,
               CASE WHEN bool_or(w5) THEN 'hour' END], lambda x: x IS NOT NULL) AS wrong_fields
FROM j GROUP BY order_id"""
RESUME_CTE = """
b AS (SELECT topic, "partition", MIN("offset") AS low_offset, MAX("offset") + 1 AS high_offset
      FROM order_messages GROUP BY 1, 2),
s AS (SELECT topic, "partition", arg_max("offset", (committed_at, "offset")) AS saved_offset
      FROM saved_offsets WHERE group_id = 'order-ingest' GROUP BY 1, 2),
r AS (SELECT b.*, s.saved_offset,
             CASE WHEN saved_offset IS NULL THEN low_offset
                  ELSE greatest(low_offset, least(saved_offset, high_offset)) END AS start_offset
      FROM b LEFT JOIN s USING (topic, "partition"))
"""
RESUME_OFFSETS_SQL = f"WITH {RESUME_CTE} SELECT * FROM r"
RESUME_UNREAD_MESSAGES_SQL = f"""WITH {RESUME_CTE}
SELECT m.topic, m."partition", m."offset", m."timestamp", m."key", m.value
FROM (SELECT DISTINCT * FROM order_messages) m JOIN r USING (topic, "partition") WHERE m."offset" >= r.start_offset"""
LOST_OFFSET_RANGES_SQL = """
WITH l AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages),
b AS (SELECT topic, "partition", min("offset") AS low, max("offset") AS high FROM l GROUP BY 1, 2),
s AS (SELECT group_id, topic, "partition", arg_max("offset", (committed_at, "offset")) AS saved FROM saved_offsets GROUP BY 1, 2, 3),
p AS (SELECT g.group_id, b.*, coalesce(s.saved, b.low) AS pos
      FROM (SELECT DISTINCT group_id FROM saved_offsets) g CROSS JOIN b LEFT JOIN s USING (group_id, topic, "partition")),
x AS (SELECT group_id, topic, "partition", low, unnest(range(pos, high + 1)) AS "offset" FROM p),
m AS (SELECT x.*, x."offset" - row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY x."offset") AS run
      FROM x ANTI JOIN l USING (topic, "partition", "offset"))
SELECT group_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, min("offset") < any_value(low) AS expired
FROM m GROUP BY group_id, topic, "partition", run"""
ORDER_GROUP_INGEST_JOB_SQL = f"""WITH {RESUME_CTE}
SELECT r.topic, r."partition", r.start_offset, r.high_offset AS next_offset,
  (SELECT count(DISTINCT m."offset") FROM order_messages m
   WHERE m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= r.start_offset) AS n_messages FROM r"""
SOCKET_RUNNING_WORD_COUNT_SQL = """SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM socket_lines) WHERE word <> '' GROUP BY word"""
SOCKET_SLIDING_WORD_COUNT_SQL = """
WITH w AS (SELECT sent_at, unnest(string_split(value, ' ')) AS word FROM socket_lines),
p AS (SELECT epoch_us(sent_at) // 2000000 * 2 AS pane, word FROM w WHERE word <> ''),
x AS (SELECT pane - 2 * j AS ws, word FROM p, range(5) t(j))
SELECT make_timestamptz(ws * 1000000) AS window_start, make_timestamptz((ws + 10) * 1000000) AS window_end,
       word, COUNT(*) AS count FROM x GROUP BY ws, word"""
_ORDER_WINDOW_SQL = """WITH {cte},
p AS (SELECT epoch_us("timestamp") // 2000000 * 2 AS pane, {key} AS k FROM dec WHERE is_valid AND {key} IS NOT NULL),
x AS (SELECT pane - 2 * j AS ws, k FROM p, range({n}) t(j))
SELECT make_timestamptz(ws * 1000000) AS window_start, make_timestamptz((ws + {length}) * 1000000) AS window_end,
       k AS {key}, COUNT(*) AS count FROM x GROUP BY ws, k"""
ORDER_DOW_TUMBLING_COUNTS_SQL = _ORDER_WINDOW_SQL.format(cte=DECODE_CTE, key="order_dow", n=1, length=2)
ORDER_DOW_SLIDING_COUNTS_SQL = _ORDER_WINDOW_SQL.format(cte=DECODE_CTE, key="order_dow", n=150, length=300)
ORDER_ID_SLIDING_COUNTS_SQL = _ORDER_WINDOW_SQL.format(cte=DECODE_CTE, key="order_id", n=150, length=300)
