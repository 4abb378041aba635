"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["train_transfers", "test_transfers", "score_template", "model_scores", "transfer_feed",
          "column_dictionary", "fold_importances"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row, cols):
    return tuple("\x00" if row[c] is None else (round(row[c], 6) if isinstance(row[c], float) else str(row[c]))
                 for c in cols)


def same(a, b, rel=1e-7, abs_tol=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return str(a) == str(b)


def assert_same_rows(spark_df, folder: str, sql: str, key: list[str] | None = None):
    cols, expected = duck(folder, sql)
    got = [r.asDict() for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    key = key or cols
    exp_sorted = sorted(expected, key=lambda r: _key(r, key))
    got_sorted = sorted(got, key=lambda r: _key(r, key))
    bad = []
    for g, e in zip(got_sorted, exp_sorted):
        for c in cols:
            if not same(g[c], e[c]):
                bad.append((c, g[c], e[c], {k: g[k] for k in key}))
    assert not bad, bad[:5]
