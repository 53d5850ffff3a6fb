"""Bar quality and training-log jobs against their reference SQL."""

from __future__ import annotations

import pytest

from barcast.plans import quality, runs
from tests.oracle import assert_matches_sql

CASES = [
    (quality.hourly_rollup, quality.HOURLY_ROLLUP_SQL),
    (quality.validated_bars, quality.VALIDATED_BARS_SQL),
    (quality.missing_bars, quality.MISSING_BARS_SQL),
    (runs.history, runs.HISTORY_SQL),
    (runs.best_checkpoints, runs.BEST_CHECKPOINTS_SQL),
    (runs.leaderboard, runs.LEADERBOARD_SQL),
    (runs.config_comparison, runs.CONFIG_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_best_epoch_small_history(spark):
    rows = [(1, 1, 1, 0.30), (1, 2, 1, 0.10), (1, 3, 1, 0.10), (1, 4, 1, 0.20),
            (2, 1, 1, float("nan")), (3, 1, 1, 0.5), (3, 1, 2, 0.4), (3, 2, 1, float("nan"))]
    h = spark.createDataFrame(rows, "run_id long, epoch int, attempt int, val_rmse double")
    latest = h.groupBy("run_id", "epoch").agg({"attempt": "max"})
    got = {r.run_id: (r.epoch, r.val_rmse, r.epochs) for r in runs.best_epochs(
        h.join(latest.withColumnRenamed("max(attempt)", "attempt"), ["run_id", "epoch", "attempt"])).collect()}
    assert got == {1: (2, 0.10, 4), 3: (1, 0.4, 2)}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_vendor_csv_ingest_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(quality.ingested_vendor_files(spark, root), root, quality.INGESTED_VENDOR_FILES_SQL)


def test_vendor_csv_ingest_small_files(spark, tmp_path):
    from barcast.sources import vendor_csv as vc

    # Made-up vendor files: two layouts, a resent copy, a damaged line, CRLF endings and an empty line.
    a = ["date,open,high,low,close,volume", "2026-01-05 09:15:00,1,2,0.5,1.5,10\r",
         "2026-01-05 09:20:00,nan,2,0.5,,11", "2026-01-05 09:25:00;1;2", ""]
    b = ["date,symbol,open,high,low,close,volume,oi", "2026-01-05T09:15:00+05:30,BBB,3,4,2,3.5,20,99",
         "2026-01-05T09:20:00+05:30,BBB,x,4,2,3.5,20,99"]
    rows = [(f"vendor/AAA/AAA_5min_20260105.csv", i + 1, t) for i, t in enumerate(a)]
    rows += [(f"vendor/AAA/AAA_5min_20260105_resent.csv", i + 1, t) for i, t in enumerate(a)]
    rows += [(f"vendor/BBB/BBB_5min_20260105.csv", i + 1, t) for i, t in enumerate(b)]
    raw = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    inst = spark.createDataFrame([(1, "AAA"), (2, "BBB")], "instrument_id long, symbol string")
    parsed = vc.parse_lines(vc.clean_lines(raw), inst)
    good = {(r.instrument_id, str(r.date), r.open, r.close, r.volume) for r in vc.good_bars(parsed).collect()}
    assert good == {(1, "2026-01-05 09:15:00", 1.0, 1.5, 10), (1, "2026-01-05 09:20:00", None, None, 11),
                    (2, "2026-01-05 09:15:00", 3.0, 3.5, 20)}
    bad = {(r.file_name, r.line_no) for r in vc.bad_lines(parsed).collect()}
    assert bad == {("vendor/AAA/AAA_5min_20260105.csv", 4), ("vendor/BBB/BBB_5min_20260105.csv", 3)}


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_vendor_tick_reconciliation_matches_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(quality.vendor_tick_reconciliation(spark, root), root,
                       quality.VENDOR_TICK_RECONCILIATION_SQL)
