"""Properties every analysis must keep, on a small hand-made log and on the sf0.001 tables."""

import datetime as dt
from decimal import Decimal

import pytest

from table_folders import sf_dir
from shopflow.operators import cleaning, funnels, traffic
from shopflow.plans import reports
from shopflow.schema import BEHAVIOR_LOG_SCHEMA, local_date_to_epoch
from shopflow.sources import tables

T0 = local_date_to_epoch("2025-03-10", "Asia/Shanghai")
RECEIVED = dt.datetime(2025, 3, 10, 12, 0, tzinfo=dt.timezone.utc)

# A made-up log for these tests: one clean copy pair, every kind of defect.
SMALL_LOG = [
    (1, 10, 100, "pv", T0 + 60, None),
    (1, 10, 100, "pv", T0 + 60, None),  # copy
    (1, 10, 100, " CART ", T0 + 120, None),  # spaces and upper case
    (1, 10, 100, "buy", T0 + 180, Decimal("9.90")),
    (1, 10, 100, "buy", T0 + 180, Decimal("12.00")),  # copy with a larger amount
    (2, 0, 100, "pv", T0 + 86400, None),  # id 0 is valid
    (2, 11, 101, "fav", T0 + 86400 + 5, None),
    (None, 10, 100, "pv", T0, None),  # missing user
    (3, 10, 100, "", T0, None),  # blank behaviour
    (3, -1, 100, "pv", T0, None),  # negative item
    (3, 10, 100, "share", T0, None),  # unknown code
    (3, 10, 100, "buy", T0, Decimal("-1.00")),  # negative amount
    (3, 10, 100, "pv", T0 * 1000, None),  # epoch in milliseconds
    (3, 10, 100, "pv", local_date_to_epoch("2025-04-14", "Asia/Shanghai"), None),  # window end
]


@pytest.fixture()
def small_log(spark):
    rows = [r + (RECEIVED,) for r in SMALL_LOG]
    return spark.createDataFrame(rows, BEHAVIOR_LOG_SCHEMA)


def test_audit_accounts_for_every_row(small_log):
    audit = {r.outcome: r.n_rows for r in cleaning.cleaning_audit(small_log).collect()}
    assert audit == {"kept": 5, "duplicate": 2, "missing": 2, "bad_value": 3, "bad_time": 2}
    assert sum(audit.values()) == len(SMALL_LOG)


def test_clean_log_collapses_copies_to_largest_amount(small_log):
    clean = cleaning.clean_behavior_log(small_log)
    rows = {(r.user_id, r.behavior): r for r in clean.collect()}
    assert len(rows) == 5
    assert rows[(1, "buy")].amount == Decimal("12.00")
    assert rows[(1, "cart")].ts == dt.datetime(2025, 3, 10, 0, 2)


def test_cleaning_is_idempotent(spark):
    log = tables.behavior_log(spark, sf_dir("sf0.001"))
    clean = cleaning.clean_behavior_log(log)
    again = cleaning.collapse_copies(clean)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0


def test_funnel_modes_are_ordered(spark):
    base = sf_dir("sf0.001")
    rows = reports.valid_rows(spark, base)
    key = ["key_level", "step"]
    ordered = {tuple(r[k] for k in key): r.n for r in funnels.ordered_funnel(rows).collect()}
    nested = {tuple(r[k] for k in key): r.n for r in funnels.funnel(rows, "nested").collect()}
    reach = {tuple(r[k] for k in key): r.n for r in funnels.funnel(rows, "reach").collect()}
    for k, n in ordered.items():
        assert n <= nested[k] <= reach[k], k


def test_new_plus_returning_is_daily_actives(spark):
    rows = reports.valid_rows(spark, sf_dir("sf0.001"))
    dau = {r.event_date: r.dau for r in traffic.daily_active_users(rows).collect()}
    split = traffic.new_vs_returning(rows).collect()
    assert {r.event_date: r.new_users + r.returning_users for r in split} == dau


def test_daily_actives_never_exceed_weekly(spark):
    rows = reports.valid_rows(spark, sf_dir("sf0.001"))
    wau = {r.week_start: r.wau for r in traffic.weekly_active_users(rows).collect()}
    for r in traffic.daily_active_users(rows).collect():
        week = r.event_date - dt.timedelta(days=r.event_date.weekday())
        assert r.dau <= wau[week]


def test_results_do_not_depend_on_session_time_zone(spark):
    base = sf_dir("sf0.001")
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(reports.hourly_heatmap(spark, base).collect()))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    ["daily_active_users", "ordered_funnel", "rfm_segments", "kpi_summary", "item_similarity",
     "cohort_retention", "peak_hours", "bind_partner_events", "parse_behavior_lines"],
)
def test_batch_analyses_run_without_python(spark, name):
    plan = _plan(getattr(reports, name)(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, (name, node)


def test_time_window_reaches_the_parquet_reader(spark):
    plan = _plan(reports.daily_active_users(spark, sf_dir("sf0.001")))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(ts," in ln and "LessThan(ts," in ln for ln in pushed), pushed
    schemas = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert schemas and all("received_at" not in ln for ln in schemas), schemas
