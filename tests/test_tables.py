"""Tables of the tick path: they hold what the jobs compute, and a second run changes nothing."""

import pytest
from quoteloom.plans import analytics, legacy, tables, ticks
from quoteloom.sources import store
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name, plain", [
    ("frames_to_ticks", ticks.frames_to_ticks),
    ("dedup_events", ticks.dedup_events),
    ("tick_bars", ticks.tick_bars),
    ("legacy_trades_to_ticks", legacy.legacy_trades_to_ticks),
    ("pca_features", analytics.pca_features),
])
def test_written_result(spark, base, tmp_path, name, plain):
    job, want = getattr(tables, name), spark_rows(plain(spark, base), 6)
    first = job(spark, base, str(tmp_path))
    assert first.columns == plain(spark, base).columns
    assert_same(spark_rows(first, 6), want)
    stored = spark.read.schema("seq long").parquet(str(tmp_path)).count()
    assert_same(spark_rows(job(spark, base, str(tmp_path)), 6), want)
    assert spark.read.schema("seq long").parquet(str(tmp_path)).count() == stored


def test_frames_without_a_tick_are_quarantined(spark, base, tmp_path):
    tables.frames_to_ticks(spark, base, str(tmp_path))
    want = ticks.frames_quarantine(spark, base)
    assert_same(spark_rows(store.read_written(spark, str(tmp_path), "quarantine", want.schema)), spark_rows(want))
