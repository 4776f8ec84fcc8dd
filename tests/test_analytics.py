"""Analytics jobs against independent SQL over the same tables."""

import duckdb
import pytest

from quoteloom.plans import analytics, legacy
from quoteloom.plans import analytics_sql as sql
from tests.compare import assert_same, rows, spark_rows

TABLES = ["tick_store", "contract_listings", "feed_control", "trade_prints", "depth_updates"]
BANDS = ["seq", "event_ref", "indicator_name", "indicator_value"]

CASES = {
    "minute_returns": (analytics.minute_returns, sql.MINUTE_RETURNS_SQL),
    "contract_correlations": (analytics.contract_correlations, sql.CONTRACT_CORRELATIONS_SQL),
    "rolling_regression": (analytics.rolling_regression, sql.ROLLING_REGRESSION_SQL),
    "synthetic_index": (analytics.synthetic_index, sql.SYNTHETIC_INDEX_SQL),
    "cross_sectional_factors": (analytics.cross_sectional_factors, sql.CROSS_SECTIONAL_FACTORS_SQL),
    "tick_indicators": (lambda *a: analytics.tick_indicators(*a).select(BANDS), sql.TICK_BANDS_SQL),
    "calendar_spreads": (analytics.calendar_spreads, sql.CALENDAR_SPREADS_SQL),
    "release_windows": (analytics.release_windows, sql.RELEASE_WINDOWS_SQL),
    "release_reaction": (analytics.release_reaction, sql.RELEASE_REACTION_SQL),
    "feed_sessions": (legacy.feed_sessions, sql.FEED_SESSIONS_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_dir):
    base = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    con.register("releases", analytics.releases(spark, base).toArrow())
    con.register("request_ids", legacy.legacy_request_ids(spark, base).select("req_id", "code").toArrow())
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    base, con = tables
    job, statement = CASES[name]
    got, want = job(spark, base), con.execute(statement).df()
    assert got.columns == list(want.columns)
    assert_same(spark_rows(got, 7), rows(want, digits=7))


def test_release_reaction_does_not_sort_its_windows(spark, data_dir):
    plan = analytics.release_reaction(spark, f"{data_dir}/odd")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[release_source" in plan and "SortAggregate(key=[release_source" not in plan
