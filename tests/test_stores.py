"""Scaling and storage jobs: reference SQL, round trips and split-size laws."""

from __future__ import annotations

import math

import pytest

from barcast.plans import stores as jobs
from tests.oracle import assert_matches_sql, rows_of_spark

CASES = [
    (jobs.stored_scalers, jobs.STORED_SCALERS_SQL),
    (jobs.scaled_lag_features, jobs.SCALED_LAG_FEATURES_SQL),
    (jobs.scaled_target, jobs.SCALED_TARGET_SQL),
    (jobs.scaling_round_trip, jobs.SCALING_ROUND_TRIP_SQL),
    (jobs.fitted_feature_stages, jobs.FITTED_FEATURE_STAGES_SQL),
    (jobs.csv_round_trip, jobs.CSV_ROUND_TRIP_SQL),
    (jobs.close_order_export, jobs.CLOSE_ORDER_EXPORT_SQL),
    (jobs.stored_splits, jobs.SPLIT_ROWS_SQL),
    (jobs.stored_test_split, jobs.STORED_TEST_SPLIT_SQL),
    (jobs.close_order_scaled_split, jobs.CLOSE_ORDER_SCALED_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_csv_round_trip_is_exact(spark, sf001):
    from barcast.plans.frames import frame

    back = jobs.csv_round_trip(spark, sf001)
    orig = frame(spark, sf001)
    assert back.schema == orig.schema
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


def test_test_split_reads_one_folder(spark, sf001):
    plan = jobs.stored_test_split(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "test" in plan


def test_close_order_export_never_leaks_upward(spark, sf001):
    assert jobs.close_order_export(spark, sf001).where("Lag_close > close").count() == 0


def _sizes(n):
    h = math.ceil(0.4 * n)
    return n - h, h - math.ceil(h / 2), math.ceil(h / 2)


def test_prepared_training_data_sizes_and_repeatability(spark, sf001):
    a = jobs.prepared_training_data(spark, sf001, seed=42)
    b = jobs.prepared_training_data(spark, sf001, seed=42)
    assert a.exceptAll(b).count() == 0
    counts = {}
    for inst, split, n in rows_of_spark(a.groupBy("instrument_id", "split").count()):
        counts.setdefault(inst, {})[split] = n
    for inst, c in counts.items():
        n = sum(c.values())
        assert (c.get("train", 0), c.get("val", 0), c.get("test", 0)) == _sizes(n)
    assert a.where("exists(features, x -> x < 0 OR x > 1) OR label < 0 OR label > 1").count() == 0
