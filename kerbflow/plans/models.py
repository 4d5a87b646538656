"""Backtests of the predictive models.

Each backtest logs its evaluation metrics and writes them to ``out/scores``. Runs with different
inputs write to versioned folders (``out/scores_v2`` and so on).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import COURIERS, ORDERS
from kerbflow.models.live_eta import backtest_eta
from kerbflow.models.offline_risk import backtest_offline_risk
from kerbflow.models.ride_time import backtest_ride_time
from kerbflow.plans.common import TRAIN_UNTIL, resolve_snapshot_folder
from kerbflow.sources.storage import Folder
from kerbflow.sources.tables import Tables


def _scores(
    tables: Tables, out: str | None, train_until: datetime, *inputs: str
) -> Folder:
    return resolve_snapshot_folder(
        tables, out, "scores", *inputs, options=train_until.isoformat()
    )


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = TRAIN_UNTIL,
    out: str | None = None,
) -> DataFrame:
    """Predict ride duration at pickup for each ride after the training period."""
    tables = Tables(spark, data_dir)
    backtest = backtest_ride_time(tables.orders, tables.couriers, train_until)
    return backtest.report(_scores(tables, out, train_until, ORDERS.table, "couriers"))


def live_eta_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = TRAIN_UNTIL,
    out: str | None = None,
) -> DataFrame:
    """Predict seconds until delivery for each in-delivery ping after the training period."""
    tables = Tables(spark, data_dir)
    backtest = backtest_eta(tables.orders, tables.pings, train_until)
    return backtest.report(
        _scores(tables, out, train_until, ORDERS.table, COURIERS.table)
    )


def offline_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = TRAIN_UNTIL,
    out: str | None = None,
) -> DataFrame:
    """Predict the risk of going offline for each in-delivery ping after the training period."""
    tables = Tables(spark, data_dir)
    backtest = backtest_offline_risk(tables.pings, train_until)
    return backtest.report(_scores(tables, out, train_until, COURIERS.table))
