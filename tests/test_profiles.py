"""Profiling and error jobs against their reference SQL."""

from __future__ import annotations

import pytest

from barcast.plans import profiles as jobs
from tests.oracle import assert_matches_sql, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.bar_table_shape, jobs.BAR_TABLE_SHAPE_SQL),
    (jobs.bar_column_info, jobs.BAR_COLUMN_INFO_SQL),
    (jobs.bar_statistics, jobs.BAR_STATISTICS_SQL),
    (jobs.lag_correlations, jobs.LAG_CORRELATIONS_SQL),
    (jobs.selected_lags, jobs.SELECTED_LAGS_SQL),
    (jobs.lag_correlations_by_instrument, jobs.LAG_CORRELATIONS_BY_INSTRUMENT_SQL),
    (jobs.lag_leak, jobs.LAG_LEAK_SQL),
    (jobs.column_ranges_by_instrument, jobs.COLUMN_RANGES_BY_INSTRUMENT_SQL),
    (jobs.last_close_rmse, jobs.LAST_CLOSE_RMSE_SQL),
    (jobs.last_close_mae, jobs.LAST_CLOSE_MAE_SQL),
    (jobs.last_close_r2, jobs.LAST_CLOSE_R2_SQL),
    (jobs.last_close_baseline_by_split, jobs.LAST_CLOSE_BASELINE_BY_SPLIT_SQL),
    (jobs.daily_trace, jobs.DAILY_TRACE_SQL),
    (jobs.analysis_correlations, jobs.ANALYSIS_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_approx_quartiles_within_rank_error(spark, sf001):
    approx = {r[0]: r for r in rows_of_spark(jobs.bar_statistics_approx(spark, sf001))}
    con = duck(sf001)
    for name, count, mean, std, mn, q25, q50, q75, mx in approx.values():
        if not count:
            continue
        values = sorted(v for (v,) in rows_of_sql(con, (
            "WITH bars AS (SELECT * FROM bar_feed QUALIFY row_number() OVER "
            "(PARTITION BY instrument_id, date ORDER BY loaded_at DESC) = 1) "
            f"SELECT \"{name}\"::DOUBLE FROM bars WHERE \"{name}\" IS NOT NULL AND NOT isnan(\"{name}\"::DOUBLE)")))
        n = len(values)
        assert count == n
        for p, q in ((0.25, q25), (0.5, q50), (0.75, q75)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, f"{name} q{p} is not a column value"
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
