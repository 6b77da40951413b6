"""Tests that evaluate the models on holdout data and on synthetic histories with known ground truth."""

import math
import os
from bisect import bisect_left, bisect_right
from random import Random
from statistics import mean, median

import pytest
from pyspark.sql.functions import col, when

from bucketframe.models import copy_failure, copy_time
from bucketframe.models.task_count import recommend_task_count
from bucketframe.queries import expand_sql, forecasts
from bucketframe.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    table,
    write_tables,
)

CUTOFF = forecasts.HOLDOUT_START


def copies(data_dir, columns, condition):
    sql = f"SELECT {columns} FROM $entries WHERE action_type = 'copy' AND {condition}"
    return collect_rows(run_sql(data_dir, expand_sql(sql)))


def read_history_tables(spark, data_dir):
    return [
        read_table(spark, data_dir, name)
        for name in ("transfer_log", "job_runs", "bucket_configs")
    ]


def test_copy_time_model_beats_median_baseline_on_holdout(spark, data_dir):
    timed_copies = copies(
        data_dir,
        "started_at, entry_id, duration_ms",
        "status = 'ok' AND size_bytes IS NOT NULL AND duration_ms > 0",
    )
    predictions, metrics = copy_time.backtest(
        *read_history_tables(spark, data_dir), CUTOFF
    )

    rows = collect_rows(predictions)
    assert sorted(row[:2] for row in rows) == sorted(
        row[1:] for row in timed_copies if row[0] >= CUTOFF
    )
    median_ms = median(row[2] for row in timed_copies if row[0] < CUTOFF)
    error = mean(abs(math.log(predicted / actual)) for _, actual, predicted in rows)
    baseline_error = mean(abs(math.log(median_ms / actual)) for _, actual, _ in rows)
    assert error <= 0.4 * baseline_error
    assert (metrics["error"], metrics["baseline_error"]) == pytest.approx(
        (error, baseline_error), rel=0.02
    )


def test_copy_failure_model_meets_auc_threshold_on_holdout(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    attempts = copies(
        data_dir,
        "started_at, entry_id, status = 'failed'",
        "status IN ('ok', 'failed')",
    )
    risks, metrics = copy_failure.backtest(
        *read_history_tables(spark, data_dir), CUTOFF
    )

    rows = collect_rows(risks)
    assert sorted(row[:2] for row in rows) == sorted(
        row[1:] for row in attempts if row[0] >= CUTOFF
    )
    success_risks = sorted(risk for _, failed, risk in rows if not failed)
    ranks = [
        bisect_left(success_risks, risk) + bisect_right(success_risks, risk)
        for _, failed, risk in rows
        if failed
    ]
    auc = mean(ranks) / (2 * len(success_risks))
    assert auc >= 0.82
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_holdout_labels_do_not_leak_into_predictions(spark, data_dir):
    log, runs, configs = read_history_tables(spark, data_dir)
    is_holdout = col("started_at") >= CUTOFF
    slower_log = log.withColumn(
        "duration_ms",
        when(is_holdout, col("duration_ms") * 9).otherwise(col("duration_ms")),
    )
    relabeled_log = log.withColumn(
        "status",
        when(is_holdout & (col("status") == "failed"), "ok").otherwise(col("status")),
    )

    for model, perturbed_log, column in (
        (copy_time, slower_log, "predicted_ms"),
        (copy_failure, relabeled_log, "risk"),
    ):
        expected, actual = (
            dict(
                collect_rows(
                    model.backtest(input_log, runs, configs, CUTOFF)[0].select(
                        "entry_id", column
                    )
                )
            )
            for input_log in (log, perturbed_log)
        )
        assert actual == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(
    "cutoff", [at(-(10**6)), at(3700)], ids=["no history", "odd history"]
)
def test_predictions_stay_in_valid_range(spark, awkward_dir, cutoff):
    durations, _ = copy_time.backtest(*read_history_tables(spark, awkward_dir), cutoff)
    risks, _ = copy_failure.backtest(*read_history_tables(spark, awkward_dir), cutoff)

    assert {
        0 < predicted < math.inf for _, _, predicted in collect_rows(durations)
    } == {True}
    assert {0 <= risk <= 1 for _, _, risk in collect_rows(risks)} == {True}


@pytest.mark.parametrize(
    "history_rows", [[("ok", 7)], [("ok", 7), ("failed", 7)], [("ok", 7), ("ok", 900)]]
)
def test_models_fit_on_one_or_two_training_rows(spark, tmp_path, history_rows):
    training_rows = [
        (entry_id, 1, "k", "copy", status, 1, 5, None, at(0), ms)
        for entry_id, (status, ms) in enumerate(history_rows)
    ]
    tables = write_tables(
        tmp_path,
        transfer_log=[
            *training_rows,
            (9, 1, "k", "copy", "ok", 1, 2**40, None, CUTOFF, 3),
        ],
    )

    assert 1 <= forecasts.copy_time_model(spark, tables).first().predicted_ms < math.inf
    assert 0 < forecasts.copy_failure_model(spark, tables).first().risk < 1


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    for query in (
        forecasts.copy_time_model,
        forecasts.copy_failure_model,
        forecasts.recommend_task_count,
    ):
        assert query(spark, empty_dir).isEmpty()


def test_forecast_recovers_known_cost_and_failure_rate(spark, tmp_path):
    """Use a synthetic log where each copy takes 50 ms plus 1 ms per 10 kB and 20% of attempts fail."""
    rng = Random(6)
    sizes = [int(10 ** rng.uniform(3, 9)) for _ in range(4000)]
    log = [
        (
            i,
            1,
            "k",
            "copy",
            "ok" if i % 5 else "failed",
            1,
            size,
            None,
            at(i * 60),
            50 + size // 10_000,
        )
        for i, size in enumerate(sizes)
    ]
    tables = write_tables(
        tmp_path,
        transfer_log=log,
        job_runs=[(1, "sync", "a", "b", None, None, None, 256, at(0))],
        listings=[("a", f"key{i}", size) for i, size in enumerate(sizes[:1000])]
        + [("b", "key0")],
        sync_rules=[(7, "a", "b"), (8, "b", "a")],
        bucket_configs=[("a", "grid"), ("b", "s3")],
    )
    (forecast,) = forecasts.sync_forecast(spark, tables).collect()

    assert (forecast.rule_id, forecast.n_objects, forecast.total_bytes) == (
        7,
        999,
        sum(sizes[1:1000]),
    )
    assert forecast.request_seconds == pytest.approx(
        sum(0.05 + size / 1e7 for size in sizes[1:1000]), rel=0.05
    )
    assert forecast.run_seconds == pytest.approx(max(sizes[1:1000]) / 1e7, rel=0.1)
    assert forecast.expected_failures == pytest.approx(200, rel=0.15)


def test_recommends_fastest_task_count_that_avoids_throttling(spark):
    """More tasks are always faster. At 1,000 tasks the grid is throttled, while S3 only adds access-denied errors."""
    rng, runs, log = Random(3), [], []
    for dest, n_tasks in [
        (dest, n_tasks)
        for dest in ("grid", "s3")
        for n_tasks in (10, 100, 1000)
        for _ in range(4)
    ]:
        run_id = len(runs)
        runs.append(
            (
                run_id,
                "sync",
                "origin",
                dest,
                None,
                None,
                None,
                n_tasks,
                at(0),
                at(1000 / n_tasks**0.5),
            )
        )
        for i in range(100):
            throttled = i < (30 if (dest, n_tasks) == ("grid", 1000) else 2)
            denied = (dest, n_tasks) == ("s3", 1000) and i >= 80
            error = (
                "503 slow down"
                if throttled
                else "403 access denied" if denied else None
            )
            log.append(
                (
                    len(log),
                    run_id,
                    f"k{i}",
                    "copy",
                    "failed" if error else "ok",
                    1,
                    rng.randint(1000, 9000),
                    error,
                    at(0),
                )
            )
    configs = [("origin", "azure"), ("grid", "grid"), ("s3", "s3")]

    recommendations = recommend_task_count(
        table(spark, "transfer_log", log),
        table(spark, "job_runs", runs),
        table(spark, "bucket_configs", configs),
    )
    assert_same_rows(
        recommendations.select("dest_bucket", "n_tasks", "n_runs", "n_counts_tried"),
        [("grid", 100, 4, 3), ("s3", 1000, 4, 3)],
    )
