"""Report jobs: each reads the staged feeds from ``tables_dir`` and returns the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.silver import build_all
from eventlake.plans import marketing, monitoring, reports
from eventlake.session import Lake
from eventlake.sinks.tables import replace_table
from eventlake.sources.tables import event_list, raw_events, read_table


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_event_counts(raw_events(spark, tables_dir))


def geo_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.geo_breakdown(raw_events(spark, tables_dir))


def device_os_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_os_breakdown(raw_events(spark, tables_dir))


def hourly_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_weekday_profile(raw_events(spark, tables_dir))


def heavy_users_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.heavy_users_top(raw_events(spark, tables_dir))


def user_device_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_device_counts(raw_events(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_profile(raw_events(spark, tables_dir))


def annotated_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.annotated_daily_volume(raw_events(spark, tables_dir),
                                          read_table(spark, tables_dir, "annotations"))


def clock_skew_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clock_skew_by_device(raw_events(spark, tables_dir))


def property_key_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_key_census(raw_events(spark, tables_dir))


def property_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_type_violations(raw_events(spark, tables_dir))


def event_type_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.event_type_coverage(raw_events(spark, tables_dir),
                                       read_table(spark, tables_dir, "event_types"))


def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_event_report(raw_events(spark, tables_dir))


def session_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_order_gaps(raw_events(spark, tables_dir))


def cohort_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cohort_latest(read_table(spark, tables_dir, "cohorts"))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_active_users(raw_events(spark, tables_dir))


def new_vs_returning_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning_users(raw_events(spark, tables_dir))


def retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.retention_weekly(raw_events(spark, tables_dir))


def utm_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.utm_first_touch(raw_events(spark, tables_dir))


def user_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_plan_history(raw_events(spark, tables_dir))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_summary(raw_events(spark, tables_dir))


def session_length_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_length_reconciliation(
        raw_events(spark, tables_dir), read_table(spark, tables_dir, "session_length_daily"))


def sessionize_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sessionize_by_gap_events(raw_events(spark, tables_dir))


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_conversion(raw_events(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.page_transitions(raw_events(spark, tables_dir))


def top_pages_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pages_daily(raw_events(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_top_pages(raw_events(spark, tables_dir))


def referrer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.referrer_attribution(raw_events(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_users(raw_events(spark, tables_dir))


def approx_upload_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_upload_lag_quantiles(raw_events(spark, tables_dir))


def active_users_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_users_reconciliation(
        raw_events(spark, tables_dir), read_table(spark, tables_dir, "active_users_daily"))


def identity_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.identity_stitching(raw_events(spark, tables_dir))


def late_arrival_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_by_app(raw_events(spark, tables_dir))


def funnel_conversion_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.funnel_conversion_by_platform(raw_events(spark, tables_dir))


def property_value_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_value_types(raw_events(spark, tables_dir))


def device_sessions_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap sessions per device as one row each (start, end, events): the batch
    rebuild of the live device sessions, for checking or replacing them."""
    return reports.sessions_from_gap(raw_events(spark, tables_dir))


def property_key_census_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_key_census_by_day(raw_events(spark, tables_dir))


def referrer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.referrer_revenue(raw_events(spark, tables_dir))


def cohort_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every cohort; cohorts whose definition can't be used are stored with the reason."""
    rules = marketing.cohort_rules(read_table(spark, tables_dir, "cohorts"))
    unusable = rules.where("reason IS NOT NULL").select("cohort_id", "name", "definition", "reason")
    replace_table(unusable, Lake(spark, tables_dir).path("reports", "unusable_cohorts"))
    return marketing.cohort_members(raw_events(spark, tables_dir), rules)


def silver_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver tables and check every key link between them."""
    raw, types = raw_events(spark, tables_dir), event_list(spark, tables_dir)
    return monitoring.key_audit(build_all(spark, tables_dir, raw, types, "silver"))


def property_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.property_value_drift(raw_events(spark, tables_dir))
