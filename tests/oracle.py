"""Compare a Spark DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "products", "movies", "seg_dict", "ratings", "basket_orders", "prior_lines", "train_lines",
    "news_labeled", "news_raw", "order_messages", "saved_offsets", "socket_lines",
]


def _canon(v):
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def canonical(rows) -> list:
    return sorted((tuple(_canon(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_matches(df, data_dir: str, sql: str) -> None:
    got = canonical(df.collect())
    want = canonical(duck_rows(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the expected-result SQL"
    mismatched = [(a, b) for a, b in zip(got, want) if a != b]
    assert not mismatched, f"first differences: {mismatched[:3]}"
