"""Stored-network jobs: scoring against SQL, a hand-checked tiny network, Adam."""

from __future__ import annotations

import numpy as np
import pytest
from barcast.plans import models as jobs
from tests.oracle import assert_matches_sql, rows_of_spark

CASES = [
    (jobs.model_inventory, jobs.MODEL_INVENTORY_SQL),
    (jobs.network_predictions, jobs.NETWORK_PREDICTIONS_SQL),
    (jobs.model_errors_by_instrument, jobs.MODEL_ERRORS_BY_INSTRUMENT_SQL),
    (jobs.model_errors_by_split, jobs.MODEL_ERRORS_BY_SPLIT_SQL),
    (jobs.held_out_evaluation, jobs.HELD_OUT_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_adam_refinement_lowers_loss(spark, sf001):
    rows = rows_of_spark(jobs.adam_refinement(spark, sf001))
    assert [r[0] for r in rows] == list(range(11))
    assert rows[10][1] < rows[0][1]
