"""Bar-frame jobs against their reference SQL, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from barcast.plans import frames as jobs
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.lags_in_time_order, jobs.LAGS_IN_TIME_ORDER_SQL),
    (jobs.lags_in_close_order, jobs.LAGS_IN_CLOSE_ORDER_SQL),
    (jobs.time_ordered_frame, jobs.TIME_ORDERED_FRAME_SQL),
    (jobs.first_bars, jobs.FIRST_BARS_SQL),
    (jobs.last_bars, jobs.LAST_BARS_SQL),
    (jobs.ordered_split, jobs.ORDERED_SPLIT_SQL),
    (jobs.ordered_three_way_split, jobs.ORDERED_THREE_WAY_SPLIT_SQL),
    (jobs.assembled_keep_list, jobs.ASSEMBLED_KEEP_LIST_SQL),
    (jobs.unpacked_keep_list, jobs.UNPACKED_KEEP_LIST_SQL),
    (jobs.bars_without_date_volume, jobs.BARS_WITHOUT_DATE_VOLUME_SQL),
    (jobs.kept_columns, jobs.KEPT_COLUMNS_SQL),
    (jobs.split_features_and_label, jobs.FEATURES_AND_LABEL_SQL),
    (jobs.complete_bars, jobs.COMPLETE_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
