"""Order-insensitive comparison of query results with a tolerance for floats."""

import calendar
import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return calendar.timegm(v.utctimetuple()) * 1000000 + v.microsecond
        return int(round(v.timestamp() * 1000000))
    if isinstance(v, dt.date):
        return v.toordinal()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, want, rel=1e-6, abs_tol=1e-9, key_cols=None):
    g = [tuple(_norm(x) for x in r) for r in got]
    w = [tuple(_norm(x) for x in r) for r in want]
    assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
    if key_cols is not None:
        g.sort(key=lambda r: _key([r[i] for i in key_cols]))
        w.sort(key=lambda r: _key([r[i] for i in key_cols]))
    else:
        g.sort(key=_key)
        w.sort(key=_key)
    for a, b in zip(g, w):
        assert _close(a, b, rel, abs_tol), f"{a} != {b}"
