"""Trade-feed jobs against reference SQL and exact counts."""

from __future__ import annotations

import re

import pytest

from barcast.plans import trades as jobs
from tests.oracle import assert_matches_sql, duck, rows_of_spark

SQL_CASES = [
    (jobs.clean_trades, jobs.CLEAN_TRADES_SQL),
    (jobs.five_minute_bars, jobs.FIVE_MINUTE_BARS_SQL),
    (jobs.hourly_bars, jobs.HOURLY_BARS_SQL),
    (jobs.equal_volume_bars, jobs.EQUAL_VOLUME_BARS_SQL),
    (jobs.feed_lateness, jobs.FEED_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_distinct_counts_within_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(jobs.distinct_counts(spark, root))}
    exact = duck(root).execute(
        "SELECT instrument_id, CAST(make_timestamp(epoch_us(ts)) AS DATE), count(*), count(DISTINCT trade_id), "
        "count(DISTINCT msg_seq) FROM ticks GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for inst, day, rows, trades, messages in exact:
        g_rows, g_trades, g_messages = got[(inst, day)]
        assert g_rows == rows
        for est, true in ((g_trades, trades), (g_messages, messages)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_size_quantiles_within_rank_error(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    con = duck(root)
    sizes = {}
    for inst, size in con.execute(
        "SELECT instrument_id, size FROM (SELECT * FROM ticks QUALIFY row_number() OVER "
        "(PARTITION BY trade_id ORDER BY msg_seq DESC) = 1) WHERE price IS NOT NULL"
    ).fetchall():
        sizes.setdefault(inst, []).append(size)
    got = rows_of_spark(jobs.trade_size_quantiles(spark, root))
    assert len(got) == len(sizes)
    for inst, trades, *qs in got:
        values = sorted(sizes[inst])
        n = len(values)
        assert trades == n
        for p, q in zip((0.5, 0.9, 0.99), qs):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_distinct_counts_use_more_tasks_for_larger_feeds(spark, sf0001):
    plan = jobs.distinct_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.read.parquet(f"{sf0001}/ticks.parquet").rdd.getNumPartitions())
    assert re.search(rf"hashpartitioning\(trade_id#\d+L, {tasks}\)", plan) and "Expand" not in plan
