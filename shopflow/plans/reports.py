"""Named analyses over a folder of shop tables.

Each function takes a session and the folder holding the tables
(``behavior_log.parquet``, ``partner_events.parquet``, ...) and returns the
result as a DataFrame, cleaning the raw log on the way with the shop's
rules. Analyses that only look at distinct users, first times or "did it
happen" read the valid rows without collapsing copies, which skips a
shuffle of the whole log; those that count rows or add amounts read the
clean log.

Functions that store tables write under the session's output root
(``shopflow.output.dir``, else the shared checkpoint folder).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import instant_to_local
from shopflow.operators import (
    approx,
    baskets,
    carts,
    cleaning,
    dashboard,
    forecasts,
    funnels,
    items,
    journeys,
    reach,
    recommend,
    revenue,
    revisions,
    sequences,
    traffic,
    users,
)
from shopflow.plans import jobs, loading, unified
from shopflow.schema import DEFAULT_RULES, ShopRules
from shopflow.session import job_dir
from shopflow.sources import landing, partner, partner_changes, tables

RULES = DEFAULT_RULES


def _tag(base_dir: str) -> str:
    """A short stable name for an input folder, to keep outputs of inputs apart."""
    path = os.path.abspath(base_dir) if "://" not in base_dir else base_dir
    name = path.rstrip("/").split("/")[-1] or "root"
    return f"{name}-{hashlib.sha1(path.encode()).hexdigest()[:10]}"


def clean_log(spark: SparkSession, base_dir: str, rules: ShopRules = RULES) -> DataFrame:
    """The clean log of ``base_dir``'s behaviour log."""
    return cleaning.clean_behavior_log(tables.behavior_log(spark, base_dir), rules)


def valid_rows(spark: SparkSession, base_dir: str, rules: ShopRules = RULES) -> DataFrame:
    """Valid behaviour rows, copies kept (for distinct and existence analyses)."""
    return cleaning.valid_behavior_rows(tables.behavior_log(spark, base_dir), rules)


def partner_rows(spark: SparkSession, base_dir: str, rules: ShopRules = RULES) -> DataFrame:
    """The partner feed bound to the canonical schema."""
    return partner.bind_partner_events(
        tables.partner_events(spark, base_dir), tables.behavior_codes(spark, base_dir), rules
    )


# --- cleaning and storage -------------------------------------------------


def clean_behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the log into a date-partitioned table (rejects quarantined); return it."""
    out = job_dir(spark, "clean_behavior_log", _tag(base_dir))
    return jobs.clean_to_table(
        tables.behavior_log(spark, base_dir), f"{out}/clean", f"{out}/quarantine", RULES
    )


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row counted under its cleaning outcome."""
    return cleaning.cleaning_audit(tables.behavior_log(spark, base_dir), RULES)


def build_behavior_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store and return the wide behaviour table (calendar columns, flags)."""
    path = job_dir(spark, "behavior_wide", _tag(base_dir))
    return jobs.build_wide_table(tables.behavior_log(spark, base_dir), path, RULES)


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile of the raw behaviour log, as stored."""
    return cleaning.profile_columns(tables.behavior_log(spark, base_dir))


def item_category_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose clean rows carry more than one category."""
    return cleaning.item_category_conflicts(clean_log(spark, base_dir))


# Dashboard filter used by the sliced views: one week, carts and purchases,
# and a stand-in category selection (ids divisible by 3).
SLICE_START = "2025-03-10"
SLICE_END = "2025-03-17"
SLICE_BEHAVIORS = ("cart", "buy")


def _slice(spark: SparkSession, base_dir: str) -> DataFrame:
    # Narrowing the cleaning window to the slice keeps the date filter on the
    # stored epoch column, where the Parquet reader can use it.
    rules = RULES.narrowed(SLICE_START, SLICE_END)
    return cleaning.slice_events(
        clean_log(spark, base_dir, rules),
        start=SLICE_START,
        end=SLICE_END,
        categories=F.pmod(F.col("category_id"), F.lit(3)) == 0,
        behaviors=SLICE_BEHAVIORS,
    )


def slice_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows of the dashboard's current filter selection."""
    return _slice(spark, base_dir)


def sliced_kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs of the dashboard's current filter selection."""
    return dashboard.kpi_summary(_slice(spark, base_dir))


# --- partner feed -----------------------------------------------------------


def bind_partner_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Partner events on the canonical schema, latest delivery per event."""
    return partner_rows(spark, base_dir)


def unified_behavior_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the shop log and the partner feed into the stored behaviour table, without double counting."""
    path = job_dir(spark, "unified_behavior", _tag(base_dir))
    unified.merge_source(valid_rows(spark, base_dir), "log", path)
    unified.merge_source(partner_rows(spark, base_dir), "partner", path)
    return unified.unified_rows(spark, path)


def refund_adjusted_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily partner order revenue, gross and net of orders a redelivery turned into refunds."""
    return revenue.refund_adjusted_revenue(
        tables.partner_events(spark, base_dir), tables.behavior_codes(spark, base_dir), RULES
    )


def combined_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active users across the shop log and the partner app."""
    return dashboard.combined_daily_active_users(
        valid_rows(spark, base_dir), partner_rows(spark, base_dir)
    )


# --- CSV batches --------------------------------------------------------------


def land_behavior_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land each batch's latest CSV landing and report incomplete batches."""
    path = job_dir(spark, "behavior_landing", _tag(base_dir))
    return jobs.land_batches(
        tables.batch_manifest(spark, base_dir), tables.behavior_lines(spark, base_dir), path
    )


def parse_behavior_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the latest landings with a parse_error flag."""
    return landing.parse_behavior_lines(
        tables.batch_manifest(spark, base_dir), tables.behavior_lines(spark, base_dir), RULES
    )


def load_csv_to_behavior_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse, clean and store landed CSV lines as the date-partitioned behaviour table."""
    out = job_dir(spark, "csv_behavior", _tag(base_dir))
    return loading.load_batches(tables.batch_manifest(spark, base_dir), tables.behavior_lines(spark, base_dir), out, RULES)


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CSV batch: declared lines against parsed, rejected, valid and shared rows."""
    return cleaning.batch_reconciliation(
        tables.batch_manifest(spark, base_dir), tables.behavior_lines(spark, base_dir), RULES
    )


# --- traffic and activity -------------------------------------------------


def traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.traffic(clean_log(spark, base_dir), by=("event_date",))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.daily_active_users(valid_rows(spark, base_dir))


def weekly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekly_active_users(valid_rows(spark, base_dir))


def behavior_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.behavior_distribution(clean_log(spark, base_dir))


def new_vs_returning(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.new_vs_returning(valid_rows(spark, base_dir))


def activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.activity_histogram(clean_log(spark, base_dir), bin_width=10)


def purchase_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by how many purchases they made."""
    return traffic.activity_histogram(clean_log(spark, base_dir), bin_width=1, measure=traffic.purchases())


def active_days_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by the number of dates they were active on."""
    return traffic.activity_histogram(valid_rows(spark, base_dir), bin_width=1, measure=traffic.active_days())


def date_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of every hour of every date."""
    return traffic.date_hour_heatmap(clean_log(spark, base_dir)).drop("n_buy")


def monthly_repurchase_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who bought, and bought again, within each month."""
    return funnels.repurchase_trend(clean_log(spark, base_dir), "month_start")


def hourly_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.hourly_heatmap(clean_log(spark, base_dir))


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.weekday_hour_heatmap(clean_log(spark, base_dir))


def peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.peak_hours(clean_log(spark, base_dir), width=2)


def conversion_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_by_hour(clean_log(spark, base_dir))


def conversion_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic.conversion_rate(valid_rows(spark, base_dir), by=("event_date",))


# --- funnels and repurchase -------------------------------------------------


def funnel_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.funnel(valid_rows(spark, base_dir), "nested")


def funnel_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.funnel(valid_rows(spark, base_dir), "reach")


def funnel_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.funnel_event_counts(clean_log(spark, base_dir))


def ordered_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.ordered_funnel(valid_rows(spark, base_dir))


def category_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.category_funnel(valid_rows(spark, base_dir))


def cart_to_buy_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.step_conversion(valid_rows(spark, base_dir), "cart", "buy", ("user_id", "item_id"))


def cart_abandonment_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.step_conversion(
        valid_rows(spark, base_dir), "cart", "buy", ("user_id", "item_id"), by=("category_id",)
    )


def repurchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.repurchase_rate(clean_log(spark, base_dir))


def repurchase_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.repurchase_trend(clean_log(spark, base_dir), "week_start")


def repurchase_trend_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.repurchase_trend_cumulative(clean_log(spark, base_dir))


def repurchase_trend_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repurchase by day, week and month, within each period and up to its end."""
    return funnels.repurchase_trend_by_period(clean_log(spark, base_dir))


def category_repurchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return funnels.category_repurchase_rate(clean_log(spark, base_dir))


# --- users ------------------------------------------------------------------


def short_term_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.retention(valid_rows(spark, base_dir), offsets=(1, 3))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.cohort_retention(valid_rows(spark, base_dir), offsets=(1, 7, 30))


def days_to_first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.days_to_first_purchase(valid_rows(spark, base_dir))


def new_user_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.new_user_conversion(valid_rows(spark, base_dir), window_days=7)


def user_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_summary(clean_log(spark, base_dir))


def user_measure_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users by active days, clicks, favourites, cart adds and purchases."""
    widths = {"active_days": 1, "n_pv": 10, "n_fav": 1, "n_cart": 1, "n_buy": 1}
    return users.measure_histograms(users.user_summary(clean_log(spark, base_dir)), widths)


def build_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes without activity."""
    return journeys.build_sessions(clean_log(spark, base_dir), gap_minutes=30)


def attribute_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by the source and channel of the click that led to them."""
    return journeys.attribute_purchases(valid_rows(spark, base_dir), partner_rows(spark, base_dir))


# The log's last full week: models learn from the rows before it and are measured on it.
LAST_WEEK = "2025-04-07"


def predict_next_week_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each known user is to buy in the coming week, and whether they did."""
    return forecasts.predicted_and_actual_buyers(clean_log(spark, base_dir), LAST_WEEK)


def cart_purchase_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many carted items are still unbought after each hour."""
    return carts.purchase_timing(valid_rows(spark, base_dir), RULES.end)


def cart_substitutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the same category bought within a week instead of those left in the cart."""
    return carts.cart_substitutes(valid_rows(spark, base_dir), within_days=7)


def purchase_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories that at least 5 buyers and 0.5% of all buyers bought one after another."""
    return sequences.purchase_sequences(valid_rows(spark, base_dir), min_support="0.005", min_buyers=5)


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.rfm_metrics(clean_log(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.rfm_scores(users.rfm_metrics(clean_log(spark, base_dir)), bins=5)


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.rfm_segments(users.rfm_metrics(clean_log(spark, base_dir)))


def rfm_segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.rfm_segment_summary(users.rfm_segments(users.rfm_metrics(clean_log(spark, base_dir))))


def user_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return users.user_concentration(clean_log(spark, base_dir), top_pcts=(15, 40))


# --- items and categories -----------------------------------------------------


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.top_items(clean_log(spark, base_dir), ("buy",), k=10)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.top_categories(clean_log(spark, base_dir), ("buy",), k=10)


def weekly_top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.top_categories(clean_log(spark, base_dir), ("buy",), k=10, by=("week_start",))


def top_items_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.top_items_per_category(clean_log(spark, base_dir), ("pv",), k=3)


def forecast_category_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected purchases of each category on every day of the coming week, beside the actual ones."""
    return forecasts.forecast_category_demand(clean_log(spark, base_dir), LAST_WEEK)


def item_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.item_features(clean_log(spark, base_dir), "item_id")


def category_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.item_features(clean_log(spark, base_dir), "category_id")


def category_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return items.category_concentration(clean_log(spark, base_dir), ("fav", "cart"), k=3)


def partner_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish what each hourly run changes in the bound partner events, and return the whole feed."""
    events, codes = tables.partner_events(spark, base_dir), tables.behavior_codes(spark, base_dir)
    return partner_changes.publish_changes(events, codes, job_dir(spark, "partner_change_feed", _tag(base_dir)), RULES)


# --- dashboard ------------------------------------------------------------------


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.kpi_summary(clean_log(spark, base_dir))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.dashboard_cube(clean_log(spark, base_dir))


def date_range_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store distinct users of every date range, category and behaviour for the dashboard, and return them."""
    path = job_dir(spark, "date_range_reach", _tag(base_dir))
    return jobs.store_date_range_reach(valid_rows(spark, base_dir), path, RULES)


def daily_metrics_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the daily report per date and return it."""
    path = job_dir(spark, "daily_metrics_report", _tag(base_dir))
    return jobs.store_daily_report(clean_log(spark, base_dir), path)


def nightly_report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the nightly report up to date with the log and show how far each date's first figures moved."""
    log, folder = tables.behavior_log(spark, base_dir), job_dir(spark, "nightly_report", _tag(base_dir))
    last = log.agg(F.max("received_at")).select(F.date_add(F.to_date(instant_to_local(F.col("max(received_at)"), RULES.tz)), 1)).first()[0]
    if last is not None:
        jobs.nightly_report(log, folder, last.isoformat(), RULES)
    return revisions.revision_summary(jobs.report_revisions(spark, folder))


def export_daily_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the daily report as CSV and return the folder read back."""
    path = job_dir(spark, "daily_metrics_csv", _tag(base_dir))
    report = dashboard.daily_metrics_report(clean_log(spark, base_dir))
    return jobs.export_report_csv(report, path)


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all dashboard tables; returns each table's name and row count."""
    out = job_dir(spark, "dashboard", _tag(base_dir))
    return jobs.refresh_dashboard(clean_log(spark, base_dir), out)


# --- recommendations and baskets ---------------------------------------------


def item_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top twenty cosine neighbours of every item from shared buyers."""
    return recommend.item_similarity(valid_rows(spark, base_dir), ("buy",), k=20, min_common=2, max_items=500)


def recommend_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten new items per buyer scored by similarity to what they bought."""
    rows = valid_rows(spark, base_dir)
    similarity = recommend.item_similarity(rows, ("buy",), k=20, min_common=2, max_items=500)
    return recommend.recommend_items(rows, similarity, ("buy",), k=10)


def backtest_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-based recommendations and the most bought items, each against the last week's purchases."""
    return forecasts.backtest_recommendations(clean_log(spark, base_dir), LAST_WEEK)


def als_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten items per user from implicit-feedback matrix factorisation."""
    return recommend.als_recommendations(clean_log(spark, base_dir), k=10)


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item sets bought together by at least 3% of buyers."""
    return baskets.frequent_itemsets(valid_rows(spark, base_dir), min_support=0.03)


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules between purchased items with confidence at least 0.2."""
    rows = valid_rows(spark, base_dir)
    sets = baskets.frequent_itemsets(rows, min_support=0.03)
    return baskets.association_rules(sets, baskets.basket_count(rows), min_confidence=0.2)


# --- approximate views ----------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(valid_rows(spark, base_dir))


def approx_category_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_category_reach(valid_rows(spark, base_dir))


def approx_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_top_items(clean_log(spark, base_dir), min_share=0.01)


def approx_user_activity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_user_activity_quantiles(clean_log(spark, base_dir))


def sample_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.sample_users(clean_log(spark, base_dir), fraction=0.1)
