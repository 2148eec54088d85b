"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, default=str)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = v.tolist() if hasattr(v, "tolist") else v
        return json.dumps([_norm(x) for x in items], sort_keys=True, default=str)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 4)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


# Most leftover rows paired by closeness after the sorted comparison.
_REMATCH_MAX = 2000


def _same_row(g, w, rel: float, abs_: float) -> bool:
    return all(_close(a, b, rel, abs_) for a, b in zip(g, w))


def assert_same_rows(got, want, rel: float = 1e-9, abs_: float = 1e-6, limit: int = 5) -> None:
    gcols, grows = got
    wcols, wrows = want
    assert list(gcols) == list(wcols), f"columns differ: {gcols} vs {wcols}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    gs = sorted(grows, key=_sort_key)
    ws = sorted(wrows, key=_sort_key)
    bad = []
    for g, w in zip(gs, ws):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            bad.append((g, w))
    if bad and len(bad) <= _REMATCH_MAX:
        # Rows whose floats agree to the sort key's rounding may sort in
        # either order: pair the leftovers by closeness instead of position.
        spare = [w for _, w in bad]
        unmatched = []
        for g, _ in bad:
            hit = next((i for i, w in enumerate(spare) if _same_row(g, w, rel, abs_)), None)
            if hit is None:
                unmatched.append(g)
            else:
                spare.pop(hit)
        bad = list(zip(unmatched, spare))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"
