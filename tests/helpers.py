import math
import os

import pyarrow.parquet as pq


def parquet_rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def norm(value):
    """Comparable form: maps as sorted items, floats rounded, datetimes naive UTC."""
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def same_rows(actual, expected):
    a = sorted((norm(r) for r in actual), key=repr)
    e = sorted((norm(r) for r in expected), key=repr)
    return a == e, [x for x in a if x not in e][:5], [x for x in e if x not in a][:5]


def assert_same_rows(actual, expected):
    ok, extra, missing = same_rows(actual, expected)
    assert ok, f"extra rows {extra}; missing rows {missing}; {len(actual)} vs {len(expected)}"


def _skeleton(value):
    """The row without its doubles, for grouping rows that should pair up."""
    if isinstance(value, float):
        return "<float>"
    if isinstance(value, tuple):
        return tuple(_skeleton(v) for v in value)
    return value


def _floats(value):
    if isinstance(value, float):
        return [value]
    if isinstance(value, tuple):
        return [f for v in value for f in _floats(v)]
    return []


def _close(a, b, rel=1e-9):
    if a == "nan" or b == "nan":
        return a == b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def assert_close_rows(actual, expected):
    """Same multiset of rows, doubles equal to a relative 1e-9."""
    def exact(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v
        return norm(v) if not isinstance(v, (list, tuple)) else tuple(exact(x) for x in v)

    def groups(rows):
        out = {}
        for r in rows:
            r = exact(tuple(r))
            out.setdefault(repr(_skeleton(r)), []).append(_floats(r))
        for v in out.values():
            v.sort(key=lambda fs: [(-1e308 if f == "nan" else f) for f in fs])
        return out

    a, e = groups(actual), groups(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)}"
    assert a.keys() == e.keys(), (
        f"unmatched rows {sorted(a.keys() - e.keys())[:3]} vs {sorted(e.keys() - a.keys())[:3]}")
    for k in a:
        assert len(a[k]) == len(e[k]), f"{k}: {len(a[k])} rows vs {len(e[k])}"
        for fa, fe in zip(a[k], e[k]):
            assert all(_close(x, y) for x, y in zip(fa, fe)), f"{k}: {fa} vs {fe}"
