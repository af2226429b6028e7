"""Each job against its independent DuckDB statement, over whole tables.

The statements (``usagegauge/plans/sql``) decode, validate and aggregate
with DuckDB's own JSON, regular expression and list functions, so agreement
checks the Spark jobs against a second reading of their definitions.  Rows
are compared as multisets; doubles to six decimals.
"""

import math
import os

import duckdb
import pytest

from usagegauge.plans import jobs
from usagegauge.plans.sql_statements import statement

RAW_TABLES = ("log_lines", "bus_messages", "staff_roster")
FOLDERS = ("sf0.01", "odd")
JOB_NAMES = {"filter_date_range": "filter_date_range_job"}


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}

    def connect(folder):
        if folder not in connections:
            con = duckdb.connect()
            for t in RAW_TABLES:
                path = os.path.join(data_root, folder, f"{t}.parquet").replace("'", "''")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            connections[folder] = con
        return connections[folder]

    yield connect
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_latency_percentiles_rank_bound(spark, duck, data_root, folder):
    """Each percentile is a value of its model whose rank is within n/100 of ceil(q*n)."""
    got = jobs.approx_latency_percentiles(spark, os.path.join(data_root, folder)).collect()
    values = {}
    for model, ms in duck(folder).execute(statement("approx_latency_percentiles")).fetchall():
        values.setdefault(model, []).append(ms)
    assert {r["model"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["model"]])
        n = len(vs)
        assert r["request_count"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in vs
            first, last = vs.index(v) + 1, n - vs[::-1].index(v)
            target = math.ceil(q * n)
            nearest = min(max(target, first), last)
            assert abs(nearest - target) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users_within_five_percent(spark, duck, data_root, folder):
    got = {r["date"]: r for r in
           jobs.approx_daily_active_users(spark, os.path.join(data_root, folder)).collect()}
    exact = {d: (n, users) for d, n, users in
             duck(folder).execute(statement("approx_daily_active_users")).fetchall()}
    assert got.keys() == exact.keys()
    for d, (n, users) in exact.items():
        assert got[d]["event_count"] == n
        assert abs(got[d]["active_users"] - users) <= 0.05 * users
