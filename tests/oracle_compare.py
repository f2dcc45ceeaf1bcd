"""Compare a job's rows with DuckDB oracle SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, json_col: bool):
    if value is None:
        return None
    if json_col and isinstance(value, str):
        try:
            return _norm(json.loads(value), False)
        except ValueError:
            return ("text", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return ("nan",)
        return ("num", f)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dict):
        return ("obj", tuple(sorted((k, _norm(v, False)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return ("arr", tuple(_norm(v, False) for v in value))
    return value


def normalise(rows, columns, json_columns=()) -> Counter:
    out = Counter()
    for row in rows:
        values = row.asDict(recursive=True) if hasattr(row, "asDict") else dict(zip(columns, row))
        out[tuple(_norm(values[c], c in json_columns) for c in columns)] += 1
    return out


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == "num" and b[0] == "num":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, source_dir: str, json_columns=()):
    cols, expected = duck_rows(sql, source_dir)
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    got = normalise(df.collect(), cols, json_columns)
    want = normalise(expected, cols, json_columns)
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    unmatched = []
    for row in missing:
        hit = next((i for i, cand in enumerate(extra) if _close(row, cand)), None)
        if hit is None:
            unmatched.append(row)
        else:
            extra.pop(hit)
    assert not unmatched and not extra, (
        f"{len(unmatched)} expected rows missing, {len(extra)} unexpected; "
        f"e.g. missing {unmatched[:2]} extra {extra[:2]}"
    )
