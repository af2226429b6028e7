"""Series statistics: hand-computed cases, with and without keys."""

import math

import numpy as np
import pytest

from usagegauge.operators import series as S


def frame(spark, values, key=None):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, v double")


def test_percentiles_interpolate(spark):
    r = S.percentiles(frame(spark, [1, 2, 3, 10]), "v", [0.5, 0.95]).first()
    assert r["p50"] == pytest.approx(2.5) and r["p95"] == pytest.approx(8.95)


def test_percentiles_match_numpy_per_key(spark):
    rng = np.random.default_rng(7)
    a, b = rng.integers(0, 1000, 200), rng.normal(size=57)
    df = frame(spark, list(a), "a").unionByName(frame(spark, list(b), "b"))
    got = {r["k"]: r for r in S.percentiles(df, "v", keys=("k",), count_name="n").collect()}
    for key, values in (("a", a), ("b", b)):
        for q in (0.5, 0.75, 0.9, 0.95, 0.99):
            assert got[key][S.percentile_name(q)] == pytest.approx(np.percentile(values, q * 100))
        assert got[key]["n"] == len(values)


def test_percentiles_empty_and_null(spark):
    r = S.percentiles(frame(spark, [None, None]), "v").first()
    assert r["p50"] == 0.0 and r["p99"] == 0.0


def test_approx_percentiles_rank_bound(spark):
    values = list(range(1, 1001)) + [5] * 300
    df = frame(spark, values)
    r = S.approx_percentiles(df, "v", (0.5, 0.9, 0.99)).first()
    s = sorted(values)
    n = len(s)
    for q in (0.5, 0.9, 0.99):
        v = r[S.percentile_name(q)]
        ranks = [i + 1 for i, x in enumerate(s) if x == v]
        target = math.ceil(q * n)
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_growth_rate(spark):
    rows = [r["growth"] for r in S.growth_rate(frame(spark, [0, 10, 15]), "v", "t")
            .orderBy("t").collect()]
    assert rows[0] is None and rows[1] is None and rows[2] == pytest.approx(0.5)


def test_growth_rate_per_key(spark):
    df = frame(spark, [1, 2], "a").unionByName(frame(spark, [4, 2], "b"))
    got = {(r["k"], r["t"]): r["growth"] for r in S.growth_rate(df, "v", "t", keys=("k",)).collect()}
    assert got[("a", 1)] == pytest.approx(1.0) and got[("b", 1)] == pytest.approx(-0.5)
    assert got[("a", 0)] is None and got[("b", 0)] is None


def test_moving_average_rows_and_nulls(spark):
    df = S.moving_average(frame(spark, [1, None, 3, 5]), "v", "t", window=2)
    assert [r["moving_avg"] for r in df.orderBy("t").collect()] == [1.0, 1.0, 3.0, 4.0]


def test_anomalies_sample_deviation(spark):
    df = frame(spark, [0] * 9 + [10])
    rows = S.detect_anomalies(df, "v", 2.5).orderBy("t").collect()
    assert [r["is_anomaly"] for r in rows] == [False] * 9 + [True]
    assert rows[-1]["z_score"] == pytest.approx(2.846, abs=1e-3)
    assert not any(r["is_anomaly"] for r in S.detect_anomalies(df, "v", 2.9).collect())


def test_anomalies_constant_and_single(spark):
    for values in ([3, 3, 3], [7]):
        rows = S.detect_anomalies(frame(spark, values), "v").collect()
        assert all(r["z_score"] is None and r["is_anomaly"] is False for r in rows)


def test_anomalies_per_key(spark):
    df = frame(spark, [0] * 9 + [10], "a").unionByName(frame(spark, [5, 5], "b"))
    rows = S.detect_anomalies(df, "v", 2.5, keys=("k",)).collect()
    flagged = [(r["k"], r["t"]) for r in rows if r["is_anomaly"]]
    assert flagged == [("a", 9)]


def test_ranked_percentiles_match_spark_percentile(spark):
    # Made-up values: a hot key with a third of the rows, a NULL key, NaN,
    # NULL and repeated values, a one-value group and an all-NULL group.
    rng = np.random.default_rng(11)
    rows = []
    for i in range(6000):
        key = "hot" if i % 3 == 0 else [None, "a", "b"][int(rng.integers(0, 3))]
        pick = int(rng.integers(0, 5))
        value = [float(rng.random() * 1000), float(rng.integers(0, 20)), None, math.nan, 5.0][pick]
        rows.append((key, i, value))
    rows += [("single", 0, 3.5), ("empty", 0, None)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    for keys in ((), ("k",)):
        want = {r[0] if keys else None: tuple(r)[len(keys):] for r in
                S.percentiles(df, "v", keys=keys, count_name="n").collect()}
        got = {r[0] if keys else None: tuple(r)[len(keys):] for r in
               S.ranked_percentiles(df, "v", keys=keys, count_name="n", ranges=8).collect()}
        assert want.keys() == got.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_ranked_percentiles_hand_case(spark):
    r = S.ranked_percentiles(frame(spark, [1, 2, 3, 10, None]), "v", [0.5, 0.95]).first()
    assert r["p50"] == pytest.approx(2.5) and r["p95"] == pytest.approx(8.95)
    empty = S.ranked_percentiles(frame(spark, [None]), "v", [0.5], count_name="n").first()
    assert (empty["n"], empty["p50"]) == (0, 0.0)
