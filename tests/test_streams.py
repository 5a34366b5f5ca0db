"""Streams: batch boundaries, restarts from checkpoints, exactly-once ingest, offsets, windows."""

from __future__ import annotations

import datetime
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from orchard.operators import offsets as off
from orchard.plans import stream_jobs as jobs
from orchard.streaming import counts as sc
from orchard.streaming import orders as so
from orchard.streaming.sources import file_stream


def _add_file(spark, folder, name, df, mtime):
    """Write ``df`` as one Parquet file ``name`` in ``folder`` with modification time ``mtime``."""
    tmp = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (mtime, mtime))


def _lines(spark, texts):
    """Text lines made up for the tests."""
    return spark.createDataFrame([(t,) for t in texts], "value string")


def _totals(spark, out):
    return {r["word"]: r["count"] for r in sc.latest_batch(spark, out).collect()}


def test_running_counts_per_batch_and_after_restart(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    os.makedirs(src)
    _add_file(spark, src, "b1", _lines(spark, ["a b a"]), 1_000_000)
    stream = sc.running_word_counts(file_stream(spark, src, "*.parquet", max_files_per_trigger=1))
    sc.run_until_caught_up(stream, sc.batch_folder_writer(f"{run}/out"), f"{run}/cp", "complete")
    assert _totals(spark, f"{run}/out") == {"a": 2, "b": 1}
    _add_file(spark, src, "b2", _lines(spark, ["b c"]), 1_000_100)
    stream = sc.running_word_counts(file_stream(spark, src, "*.parquet", max_files_per_trigger=1))
    sc.run_until_caught_up(stream, sc.batch_folder_writer(f"{run}/out"), f"{run}/cp", "complete")
    assert _totals(spark, f"{run}/out") == {"a": 2, "b": 2, "c": 1}
    batches = sorted(int(d.split("=")[1]) for d in os.listdir(f"{run}/out") if d.startswith("batch_id="))
    assert batches == [0, 1]
    first = {r["word"]: r["count"] for r in spark.read.parquet(f"{run}/out/batch_id=0").collect()}
    assert first == {"a": 2, "b": 1}


def test_single_space_split_keeps_tabs(spark):
    words = [r[0] for r in _lines(spark, ["a\tb  c "]).select(sc.single_space_words("value")).collect()]
    assert words == ["a\tb", "c"]


def test_sliding_windows_membership(spark):
    panes = spark.createDataFrame(
        [(datetime.datetime(1970, 1, 1, 0, 0, 10), "w", 1)], "pane_start timestamp, word string, count long"
    )
    starts = sorted(r["window_start"].second for r in sc.panes_to_windows(panes, "word", 10).collect())
    assert starts == [2, 4, 6, 8, 10]


@pytest.mark.parametrize("section", [10, 3600])
def test_windows_are_summed_within_each_key_and_expanded_last(spark, section, monkeypatch):
    monkeypatch.setattr(sc, "SECTION_SECONDS", section)
    rng = np.random.default_rng(section)
    at = {(int(t) * 2, f"k{rng.integers(3)}"): int(rng.integers(1, 9)) for t in rng.integers(0, 60, 50)}
    start = datetime.datetime(2026, 1, 1, 0, 59)
    rows = [(start + datetime.timedelta(seconds=t), k, n) for (t, k), n in at.items()]
    windows = sc.panes_to_windows(spark.createDataFrame(rows, "pane_start timestamp, word string, count long"), "word", 10)
    want = Counter()
    for t, k, n in rows:
        for j in range(5):
            want[t - datetime.timedelta(seconds=2 * j), k] += n
    found = windows.collect()
    assert {(r["window_start"], r["word"]): r["count"] for r in found} == want and len(found) == len(want)
    assert all(r["window_end"] - r["window_start"] == datetime.timedelta(seconds=10) for r in found)
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    last = min(plan.index(op) for op in ("Window", "Aggregate"))
    assert plan.index("Generate explode(sequence(at") < last  # above, so after, all that needs a shuffle


def _messages(spark, rows):
    """Order messages made up for the tests, including deliberately broken JSON."""
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, key string, value string"
    )


def _msg(partition, offset, second, value):
    return ("orders", partition, offset, datetime.datetime(2026, 9, 1, 0, 0, second), None, value)


def test_ingest_exactly_once_across_batches_and_restart(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    os.makedirs(src)
    ok = '{"order_id": 5, "user_id": 7}'
    b1 = [_msg(0, 10, 1, ok), _msg(0, 11, 2, "[1]"), _msg(1, 3, 3, ok), _msg(1, 3, 3, ok)]
    b2 = [_msg(0, 12, 4, '{"order_id": "6"}'), _msg(0, 11, 2, "[1]"), _msg(1, 4, 5, None)]  # offset 11 redelivered
    _add_file(spark, src, "b1", _messages(spark, b1), 1_000_000)
    _add_file(spark, src, "b2", _messages(spark, b2), 1_000_100)
    table = "ingest_test_orders"
    so.ingest_stream(file_stream(spark, src, "*.parquet", max_files_per_trigger=1), table, f"{run}/cp",
                     table_path=f"{run}/table", audit_dir=f"{run}/audit")
    b3 = [_msg(0, 10, 1, ok), _msg(0, 13, 6, "")]  # a redelivered copy and one new record
    _add_file(spark, src, "b3", _messages(spark, b3), 1_000_200)
    rows = so.ingest_stream(file_stream(spark, src, "*.parquet", max_files_per_trigger=1), table, f"{run}/cp",
                            table_path=f"{run}/table", audit_dir=f"{run}/audit")
    got = {(r["partition"], r["offset"]): (r["order_id"], r["is_valid"], r["raw"]) for r in rows.collect()}
    assert got == {
        (0, 10): ("5", True, None), (0, 11): (None, False, "[1]"), (1, 3): ("5", True, None),
        (0, 12): ("6", True, None), (1, 4): (None, False, None), (0, 13): (None, False, ""),
    }
    audit = so.read_audit(spark, f"{run}/audit").collect()
    per_partition = {}
    for a in audit:
        per_partition.setdefault(a["partition"], []).append((a["from_offset"], a["until_offset"], a["records"]))
    assert sorted(per_partition[0]) == [(10, 12, 2), (12, 13, 1), (13, 14, 1)]
    assert sorted(per_partition[1]) == [(3, 4, 1), (4, 5, 1)]
    # a replayed batch adds nothing
    so.ingest_batch_writer(table, f"{run}/cp/batch_ranges", f"{run}/table")(_messages(spark, b1), 0)
    assert spark.table(table).count() == 6


def test_a_batch_reads_only_the_partitions_that_can_hold_its_offsets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(so, "BATCHES_LISTED", 1)
    table, ranges = "ingest_test_pruned", f"{tmp_path}/ranges"
    write = so.ingest_batch_writer(table, ranges, f"{tmp_path}/table")
    for batch, first in enumerate([0, 10, 20]):
        write(_messages(spark, [_msg(p, o, 1, "{}") for p in (0, 1) for o in range(first, first + 10)]), batch)

    def partitions_read(lo, hi):
        bounds = spark.createDataFrame([("orders", 0, lo, hi)], "topic string, partition int, lo long, hi long")
        rows = so.stored_between(spark.table(table), bounds, so.listed_ranges(spark, table, ranges, 3), 3)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        return int(re.search(r"InMemoryFileIndex\((\d+) paths\)", plan)[1]), rows.count()

    assert partitions_read(30, 39) == (0, 0)
    assert partitions_read(12, 14) == (1, 6)
    assert partitions_read(19, 20) == (2, 4)
    assert so.listed_ranges(spark, table, f"{tmp_path}/none", 0).count() == 6  # taken from the table


def test_resume_positions_clamp_and_reset(spark):
    log = _messages(spark, [_msg(0, o, 1, "{}") for o in range(10, 20)] + [_msg(1, 0, 1, "{}")])
    for saved_offset, start in [(5, 10), (15, 15), (20, 20), (25, 20)]:
        saved = spark.createDataFrame(
            [("g", "orders", 0, saved_offset, datetime.datetime(2026, 1, 1)),
             ("g", "orders", 0, 0, datetime.datetime(2025, 1, 1)),
             ("other", "orders", 1, 0, datetime.datetime(2026, 1, 1))],
            "group_id string, topic string, partition int, offset long, committed_at timestamp",
        )
        got = {r["partition"]: r["start_offset"] for r in off.resume_positions(log, saved, "g").collect()}
        assert got == {0: start, 1: 0}
        latest = {r["partition"]: r["start_offset"] for r in off.resume_positions(log, saved, "g", "latest").collect()}
        assert latest == {0: start, 1: 1}
        ignored = {r["partition"]: r["start_offset"]
                   for r in off.resume_positions(log, saved, "g", "latest", ignore_saved=True).collect()}
        assert ignored == {0: 20, 1: 1}
    unread = off.unread_messages(log, saved, "g")
    assert unread.count() == 1
    with pytest.raises(ValueError):
        off.resume_positions(log, saved, "g", "middle")


@pytest.mark.parametrize(
    "name",
    [
        "order_message_decode", "order_bad_records", "order_log_reconciliation", "resume_offsets", "resume_unread_messages", "lost_offset_ranges", "order_group_ingest_job",
        "socket_running_word_count", "socket_sliding_word_count", "order_dow_tumbling_counts",
        "order_dow_sliding_counts", "order_id_sliding_counts", "orders_stream_to_table",
    ],
)
def test_matches_expected_sql(spark, sf_small, name):
    assert_matches(getattr(jobs, name)(spark, sf_small), sf_small, getattr(jobs, name.upper() + "_SQL"))


def test_offset_audit_laws(spark, sf_small):
    audit = jobs.offset_range_audit(spark, sf_small).collect()
    log = spark.read.parquet(f"{sf_small}/order_messages.parquet")
    distinct = {(r["partition"]): r["n"] for r in log.groupBy("partition").agg(F.count_distinct("offset").alias("n")).collect()}
    records = {}
    for a in audit:
        records[a["partition"]] = records.get(a["partition"], 0) + a["records"]
    assert records == distinct


@pytest.mark.parametrize("name", ["order_message_decode", "order_log_reconciliation", "order_dow_sliding_counts", "socket_running_word_count"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches(getattr(jobs, name)(spark, odd), odd, getattr(jobs, name.upper() + "_SQL"))


def test_text_batches_and_preview(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    os.makedirs(src)
    _add_file(spark, src, "b1", _lines(spark, ["a b a"]), 1_000_000)
    counts = sc.running_word_counts(file_stream(spark, src, "*.parquet"))
    line = F.format_string("(%s,%d)", F.col("word"), F.col("count"))
    sc.run_until_caught_up(counts, sc.text_batch_writer(f"{run}/text", line), f"{run}/cp", "complete")
    assert sorted(r[0] for r in spark.read.text(f"{run}/text/batch_id=0").collect()) == ["(a,2)", "(b,1)"]
    query = sc.start_preview(counts, "complete", table="preview_counts", checkpoint=f"{run}/cp_preview")
    query.processAllAvailable()
    query.stop()
    assert {r["word"]: r["count"] for r in spark.table("preview_counts").collect()} == {"a": 2, "b": 1}


def test_join_long_tokens(spark):
    from orchard.functions.columns import join_long_tokens

    df = spark.createDataFrame([(["ab", "c", "def"],), ([],)], "t array<string>")
    assert [r[0] for r in df.select(join_long_tokens("t")).collect()] == ["ab/def", ""]


@pytest.mark.parametrize("value,order_id,day", [
    ('{"order_id":1,"day":1.10}', "1", "1.10"), ('\n\t{"order_id":-2.50,"day":1e3}', "-2.50", "1e3"),
    ('{"order_id":"a 1 \\" 2","day":7}', 'a 1 " 2', "7"), ('{"order_id":1} x', None, None), ('{"order_id":1},{"order_id":2}', None, None),
    ("{'order_id':1}", None, None), ('{"order_id":NaN}', None, None), ('{"order_id":01}', None, None), ("[1]", None, None), ("null", None, None),
    ('{"order_id":1}]', None, None), ('{"order_id":1}] junk', None, None), ('{"order_id":1}],[2', None, None), ('{1:2}', None, None),
    ('{"order_id":{"x":1.50,"y":"2 3"},"day":"[1]"}', '{"x":1.50,"y":"2 3"}', "[1]"), ("", None, None), (None, None, None),
])
def test_messages_are_read_strictly(spark, value, order_id, day):
    from orchard.functions.json_orders import decode_orders

    row = decode_orders(spark.createDataFrame([(value,)], "value string")).first()
    assert (row["order_id"], row["day"]) == (order_id, day)
    assert row["is_valid"] == (order_id is not None) and row["raw"] == (None if row["is_valid"] else value)


@pytest.mark.parametrize("drop_table", [False, True])
def test_ingest_job_restarts_on_a_table_of_several_files(spark, sf_small, tmp_path, drop_table):
    from orchard.plans import stream_jobs

    log = spark.read.parquet(f"{sf_small}/order_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    early, late = log.where("offset % 3 != 0"), log.where("offset % 3 = 0")
    stored = f"{tmp_path}/in/order_messages.parquet"
    early.repartition(3).write.parquet(stored)
    run = f"{tmp_path}/run"
    assert stream_jobs.orders_stream_to_table(spark, f"{tmp_path}/in", run).count() == early.count()
    if drop_table:
        spark.sql(f"DROP TABLE {stream_jobs._run_database(spark, run)}.order_test")
    late.union(early.limit(20)).coalesce(1).write.mode("append").parquet(stored)
    rows = stream_jobs.orders_stream_to_table(spark, f"{tmp_path}/in", run)
    assert rows.count() == rows.select("topic", "partition", "offset").distinct().count() == log.count()


def test_reconciliation_compares_by_value(spark):
    # made-up messages about order 1 (user 3, first order, weekday 2, hour 9) and others
    from orchard.functions.json_orders import decode_orders
    from orchard.operators.reconcile import reconcile_orders

    values = ['{"order_id":1,"user_id":"3","hour":9.0}', '{"order_id":"1","user_id":3,"eval_set":"train","order_dow":"x"}',
              '{"order_id":1e1,"user_id":4}', '{"order_id":1.5}', '{"order_id":"one"}', '{"user_id":3}', "no message"]
    orders = spark.createDataFrame([(1, 3, "prior", 1, 2, 9), (2, 3, "prior", 2, 2, 9)],
                                   "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int")
    decoded = decode_orders(spark.createDataFrame([(v,) for v in values], "value string"))
    got = {r["order_id"]: tuple(r)[1:] for r in reconcile_orders(decoded, orders).collect()}
    assert got == {1: (2, True, ["eval_set", "order_dow"]), 2: (0, True, []), 10: (1, False, [])}


def test_missing_ranges_in_blocks(spark):
    held = [0, 1, 4, 5, 9, 10, 11, 30, 31, 33]
    log = _messages(spark, [_msg(0, o, 1, "{}") for o in held + held[:3]] + [_msg(1, 7, 1, "{}")])
    for block in (1, 4, 5, 1000):
        assert sorted(tuple(r)[2:] for r in off.missing_ranges(log, block).collect()) == [(2, 4), (6, 9), (12, 30), (32, 33)]


def test_lost_ranges_of_groups(spark):
    log = _messages(spark, [_msg(0, o, 1, "{}") for o in (10, 11, 14)])
    at = datetime.datetime(2026, 1, 1)
    saved = spark.createDataFrame([("late", "orders", 0, 7, at), ("in a hole", "orders", 0, 13, at), ("done", "orders", 0, 20, at), ("new", "orders", 5, 1, at)],
                                  "group_id string, topic string, partition int, offset long, committed_at timestamp")
    got = {tuple(r) for r in off.lost_ranges(log, saved).collect()}
    assert got == {("late", "orders", 0, 7, 10, True), ("late", "orders", 0, 12, 14, False),
                   ("in a hole", "orders", 0, 13, 14, False), ("new", "orders", 0, 12, 14, False)}


def test_a_stopped_consumer_resumes_from_its_saved_position(spark, tmp_path, monkeypatch):
    data, run = f"{tmp_path}/in", f"{tmp_path}/run"
    # The later offsets arrive first, so the position may not pass them until the earlier ones are stored.
    files = [range(20, 30), range(10, 20), range(30, 40)]
    for k, offsets in enumerate(files):
        rows = _messages(spark, [_msg(0, o, 1, "[1]" if o % 7 else '{"order_id":1}') for o in offsets])
        rows.coalesce(1).write.mode("append").parquet(f"{data}/order_messages.parquet")
        time.sleep(1.1)
    future = datetime.datetime(2100, 1, 1)  # a clock that was ahead
    schema = "group_id string, topic string, partition int, offset long, committed_at timestamp"
    spark.createDataFrame([("order-ingest", "orders", 0, 12, future), ("other", "orders", 0, 3, future)], schema).write.parquet(f"{data}/saved_offsets.parquet")
    one_by_one = lambda s, folder, name: file_stream(s, f"{folder}/{name}.parquet", max_files_per_trigger=1)
    monkeypatch.setattr(jobs, "_stream", one_by_one)
    saved, save = [], so.save_positions

    def stop_after_two(positions, group_id, folder):
        save(positions, group_id, folder)
        saved.append([r["offset"] for r in positions.collect()])
        if len(saved) == 3:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(so, "save_positions", stop_after_two)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.order_group_ingest_job(spark, data, run)
    assert saved == [[], [], [30]]  # before the run, after the later offsets, after the earlier ones
    monkeypatch.setattr(so, "save_positions", save)
    assert [tuple(r) for r in jobs.order_group_ingest_job(spark, data, run).collect()] == [("orders", 0, 30, 40, 10)]
    assert [tuple(r) for r in jobs.order_group_ingest_job(spark, data, run).collect()] == [("orders", 0, 40, 40, 0)]
    stored = spark.table(f"{jobs._run_database(spark, run)}.group_messages")
    assert sorted(r["offset"] for r in stored.collect()) == list(range(12, 40))


def test_late_and_repeated_orders_count_once_without_stream_state(spark, tmp_path):
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    os.makedirs(src)
    order = lambda offset, second, dow: _msg(0, offset, second, f'{{"order_dow":{dow}}}')
    batches = [[order(1, 1, 3), order(2, 50, 3)], [order(3, 0, 3), order(1, 1, 3), order(4, 1, '"3"')], [order(2, 50, 3), _msg(0, 5, 1, "[1]")]]
    for k, rows in enumerate(batches):
        _add_file(spark, src, f"b{k}", _messages(spark, rows), 1_000_000 + 100 * k)
    stream = lambda: file_stream(spark, src, "*.parquet", max_files_per_trigger=1)
    for _ in range(2):  # a restart adds nothing
        panes = so.count_orders(stream(), "order_dow", "counted_test_orders", run)
        assert {(r["pane_start"].second, r["order_dow"]): r["count"] for r in panes.collect()} == {(0, "3"): 3, (50, "3"): 1}
    assert not os.path.exists(f"{run}/checkpoint/state")
    assert spark.read.parquet(f"{run}/panes/batch_id=1").count() == 1
