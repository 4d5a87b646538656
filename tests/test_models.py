"""Tests for model accuracy on held-out days, label correctness and temporal data leakage."""

import math
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from kerbflow.feeds import DELIVERED, DELIVERING, PICKED_UP
from kerbflow.models.live_eta import backtest_eta, delivering_pings
from kerbflow.models.offline_risk import backtest_offline_risk
from kerbflow.models.ride_time import backtest_ride_time, delivered_orders
from kerbflow.plans import models, sql
from kerbflow.plans.common import TRAIN_UNTIL
from kerbflow.sources.tables import Tables
from tests.brute_force import area_under_roc
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import (
    HOUR,
    NOON,
    at,
    to_dataframe,
    order,
    orders,
    make_ping,
    pings,
    values,
)

RIDE_ENDPOINTS_SQL = f"""(SELECT order_id, min(event_time) FILTER (event_type = 'COURIER_PICKED_UP') AS picked_up,
    min(event_time) FILTER (event_type = 'ORDER_DELIVERED') AS delivered,
    delivered < '2025-03-08' AS in_training FROM {sql.DISTINCT_ORDERS} GROUP BY order_id)"""

RIDES_SQL = f"""SELECT order_id, {sql.seconds_between("picked_up", "delivered")} AS actual_s, in_training
    FROM {RIDE_ENDPOINTS_SQL} WHERE actual_s > 0 AND actual_s < 3600"""

REMAINING_TIME_SQL = f"""SELECT event_id, order_id, {sql.seconds_between("event_time", "delivered")} AS remaining_s,
    in_training FROM {sql.DISTINCT_PINGS} JOIN {RIDE_ENDPOINTS_SQL} USING (order_id)
    WHERE courier_status = 'ONLINE_DELIVERING' AND remaining_s > 0 AND remaining_s < 3600"""

DROPOUTS_SQL = f"""SELECT event_id, courier_id,
    lead(courier_status) OVER {sql.COURIER_WINDOW_SPEC} = 'OFFLINE' AS went_offline,
    event_time < '2025-03-08' AS in_training FROM {sql.DISTINCT_PINGS}
    QUALIFY courier_status = 'ONLINE_DELIVERING' AND went_offline IS NOT NULL"""


def query_examples(data_dir, statement, training):
    split_sql = f"SELECT * EXCLUDE (in_training) FROM ({statement}) WHERE in_training = {training}"
    return run_duckdb_query(data_dir, split_sql)


@pytest.mark.parametrize(
    ("run", "statement"),
    [
        (models.delivery_time_model, RIDES_SQL),
        (models.live_eta_model, REMAINING_TIME_SQL),
        (models.offline_risk_model, DROPOUTS_SQL),
    ],
    ids=["ride", "eta", "risk"],
)
def test_every_held_out_example_has_positive_finite_prediction(
    spark, data_dir, run, statement
):
    result = run(spark, data_dir).toArrow()
    prediction_column = result.column_names[-1]
    assert_same_rows(
        result.drop_columns(prediction_column),
        query_examples(data_dir, statement, training=False),
    )
    assert all(0 < value < math.inf for value in result[prediction_column].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("run", "statement", "label", "at_most"),
    [
        (models.delivery_time_model, RIDES_SQL, "actual_s", 0.9),
        (models.live_eta_model, REMAINING_TIME_SQL, "remaining_s", 0.95),
    ],
    ids=["ride", "eta"],
)
def test_duration_models_beat_training_median_baseline(
    spark, data_root, folder, scale, run, statement, label, at_most
):
    data_dir = str(data_root / scale)
    baseline = median(
        query_examples(data_dir, statement, training=True)[label].to_pylist()
    )
    rows = run(spark, data_dir, out=folder.path).collect()
    model_mae = fmean(abs(row.predicted_s - row[label]) for row in rows)
    baseline_mae = fmean(abs(baseline - row[label]) for row in rows)
    assert model_mae <= at_most * baseline_mae
    scores = spark.read.parquet((folder / "scores").path).first()
    assert tuple(scores) == pytest.approx(
        (len(rows), model_mae, baseline_mae), rel=0.005
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_offline_risk_model_meets_minimum_auc(spark, data_root, folder, scale):
    rows = models.offline_risk_model(
        spark, str(data_root / scale), out=folder.path
    ).collect()
    auc = area_under_roc(
        *([r.risk for r in rows if r.went_offline is o] for o in (True, False))
    )
    assert auc >= 0.65
    scores = spark.read.parquet((folder / "scores").path).first()
    assert scores.area_under_roc == pytest.approx(auc)


def test_held_out_delivery_times_do_not_leak_into_predictions(spark, typical_dir):
    tables = Tables(spark, typical_dir)
    should_shift = (F.col("event_type") == DELIVERED) & (
        F.col("event_time") >= at(-10 * HOUR)
    )
    shifted_time = F.when(
        should_shift, F.expr("event_time + INTERVAL 90 SECONDS")
    ).otherwise(F.col("event_time"))
    feeds = tables.orders, tables.orders.withColumn("event_time", shifted_time)
    for backtest, other_input, key in [
        (backtest_ride_time, tables.couriers, "order_id"),
        (backtest_eta, tables.pings, "event_id"),
    ]:
        before, after = (
            dict(
                values(
                    backtest(feed, other_input, TRAIN_UNTIL).predictions,
                    key,
                    "predicted_s",
                )
            )
            for feed in feeds
        )
        common_ids = before.keys() & after.keys()
        assert len(common_ids) > 300
        assert all(
            before[row_id] == pytest.approx(after[row_id]) for row_id in common_ids
        )


def test_future_pings_do_not_leak_into_offline_risk(spark, typical_dir):
    feed = Tables(spark, typical_dir).pings
    full, truncated = (
        dict(
            values(
                backtest_offline_risk(df, TRAIN_UNTIL).predictions, "event_id", "risk"
            )
        )
        for df in (feed, feed.filter(F.col("event_time") < at(HOUR)))
    )
    assert truncated and truncated == pytest.approx(
        {key: full[key] for key in truncated}, rel=1e-4
    )


def test_elapsed_time_is_null_for_ping_before_pickup():
    events = orders(order(PICKED_UP, 10), order(DELIVERED, 100))
    pings_df = pings(
        *(make_ping(DELIVERING, time, order_id="ord_1") for time in (5, 25))
    )
    result = delivering_pings(delivered_orders(events), pings_df)
    assert values(result, "remaining_s", "elapsed_s") == [(75, 15), (95, None)]


@pytest.mark.parametrize("training_rides", [0, 1, 3])
def test_ride_time_model_handles_few_or_identical_training_examples(training_rides):
    pickup_times = {f"old_{i}": -HOUR for i in range(training_rides)} | {"new": 0}
    events = orders(
        *(
            order(PICKED_UP, time, order_id=key, zone_id=key)
            for key, time in pickup_times.items()
        ),
        *(
            order(DELIVERED, time + 400, order_id=key)
            for key, time in pickup_times.items()
        ),
    )
    predictions = backtest_ride_time(
        events, to_dataframe("couriers", []), NOON
    ).predictions
    assert values(predictions, "predicted_s") == pytest.approx(
        [400 if training_rides else 600]
    )


def test_offline_risk_is_small_but_nonzero_without_positive_training_labels():
    pings_df = pings(*(make_ping(DELIVERING, 15 * step) for step in range(-8, 2)))
    assert values(
        backtest_offline_risk(pings_df, NOON).predictions, "risk"
    ) == pytest.approx([0.1])
