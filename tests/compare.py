"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "sensor_lines",
    "corpus_lines",
    "corpus_files",
    "show_episodes",
    "show_characters",
    "script_lines",
    "happiness_lexicon",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item(), digits)
    return value


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 6, rel: float = 1e-9) -> None:
    """The Spark result and the SQL result hold the same multiset of rows.

    Doubles are compared after rounding to ``digits`` places. Rows that differ then may lie on either side of a rounding
    boundary, so their unrounded values are compared with the tolerance.
    """
    cols, expected = duckdb_rows(sql, folder)
    actual_cols = spark_df.columns
    assert [c.lower() for c in actual_cols] == [c.lower() for c in cols], (actual_cols, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    left, right = normalize(actual, digits), normalize(expected, digits)
    if left == right:
        return
    for a, b in zip(unmatched(actual, right, digits), unmatched(expected, left, digits), strict=True):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits), (a, b)
            else:
                assert x == y, (a, b)


def unmatched(rows, others: Counter, digits: int) -> list[tuple]:
    """The rows without an equal among the others after rounding, as they are, in order of their other values, then of the doubles."""
    left = Counter(others)
    out = []
    for row in rows:
        (rounded,) = normalize([row], digits)
        if left[rounded] > 0:
            left[rounded] -= 1
        else:
            out.append(row)
    exact = lambda row: tuple(repr(v) for v in row if not isinstance(v, float))
    return sorted(out, key=lambda row: (exact(row), tuple(v for v in row if isinstance(v, float) and not math.isnan(v))))
