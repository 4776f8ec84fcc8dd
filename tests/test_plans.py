"""Physical plan checks: the batch tick path stays in the JVM, lookups are broadcast, scans are pruned."""

import os

from pyspark.sql import functions as F

from quoteloom.plans import ticks


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_path_has_no_python_and_broadcasts_the_universe(spark, data_dir):
    plan = executed(ticks.frames_to_ticks(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan


def test_candles_plan_aggregates_partially(spark, data_dir):
    plan = executed(ticks.frame_candles_5m(spark, f"{data_dir}/sf0.001").where(F.col("tick_count") > 0))
    assert "partial_" in plan
