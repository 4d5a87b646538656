"""Zone reports built from the analytics job's stored window outputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics import reports
from kerbflow.operators.combine import union_by_name
from kerbflow.sources.storage import Folder
from kerbflow.streaming import analytics
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.window_outputs import WindowOutput

# Report name -> the columns it contributes to the overview.
_OVERVIEW_COLUMNS = {
    "revenue_by_zone": ["total_revenue_eur"],
    "cancellation_summary": ["cancellation_rate_pct"],
    "delivery_summary": ["total_delivered"],
    "fleet_by_zone": ["low_battery"],
    "demand_supply_health": ["avg_orders_waiting", "avg_couriers_available"],
    "spike_report": ["anomaly_count"],
}


def build_window_reports(job_folder: Folder) -> dict[str, DataFrame]:
    """Build all reports from the analytics job's folder, keyed by name. The job may be stopped.

    Each window counts once, with its latest values. Spike detection uses closed windows only.
    """

    def load_output(metric: analytics.Metric) -> WindowOutput:
        empty_df = job_folder.read_table(metric.feed.schema, only=[])
        return metric.output(StreamJob("reports", job_folder), empty_df)

    revenue_df = reports.revenue_by_zone_platform(
        load_output(analytics.REVENUE).latest()
    )
    fleet_df = reports.fleet_summary(load_output(analytics.FLEET).latest())
    demand_df = load_output(analytics.DEMAND).latest()
    supply_df = load_output(analytics.SUPPLY).latest()
    cancellations_df = load_output(analytics.CANCELLATION).latest()
    series_df = reports.delivery_spikes(load_output(analytics.DELIVERY_SERIES).closed())
    return {
        "revenue_by_zone_platform": revenue_df,
        "revenue_by_zone": reports.revenue_by_zone(revenue_df),
        "cancellation_summary": reports.cancellation_summary(cancellations_df),
        "delivery_summary": reports.delivery_summary(
            load_output(analytics.DELIVERY).latest()
        ),
        "fleet_summary": fleet_df,
        "fleet_by_zone": reports.fleet_by_zone(fleet_df),
        "demand_supply_health": reports.demand_supply_health(demand_df, supply_df),
        "delivery_spikes": series_df.filter("is_anomaly"),
        "spike_report": reports.spike_report(series_df),
    }


def publish_reports(job_folder: Folder) -> dict[str, DataFrame]:
    """Publish all window reports together as the next ``reports/run=<n>`` and read them back."""
    report_dfs = build_window_reports(job_folder)
    target = (job_folder / "reports").next_numbered("run")
    target.publish_tables(report_dfs)
    return {
        name: (target / name).read_table(df.schema) for name, df in report_dfs.items()
    }


def build_zone_overview(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the window reports' key metrics per zone, using 0 where a report lacks the zone."""
    union_df = union_by_name(
        report_dfs[name].select("zone_id", *cols)
        for name, cols in _OVERVIEW_COLUMNS.items()
    )
    agg_exprs = (F.zeroifnull(F.max(name)).alias(name) for name in union_df.columns[1:])
    return union_df.groupBy("zone_id").agg(*agg_exprs)
