"""Chart points against SQL, and the line that they draw."""

from __future__ import annotations

import datetime as dt

import pytest
from barcast.plans import trades
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("root_name", ["sf0001", "odd"])
def test_price_chart_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(trades.price_chart(spark, root), root, trades.PRICE_CHART_SQL)
