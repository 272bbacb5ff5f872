"""Analyses whose result is not one fixed table: estimates, samples, baskets, ALS, refresh.

Each is checked against exact values computed by brute force with DuckDB
and plain Python over the same tables.
"""

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from table_folders import sf_dir
from shopflow.plans import reports
from shopflow.plans.sql import over_clean_log

SCALES = ["sf0.01", "odd"]


def exact_map(base, body):
    _, rows = duckdb_rows(base, over_clean_log(body))
    return {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_active_users_within_five_percent(spark, scale):
    base = sf_dir(scale)
    exact = exact_map(base, "SELECT CAST(ts AS DATE), count(DISTINCT user_id) FROM clean GROUP BY 1")
    got = {r.event_date: r.dau_estimate for r in reports.approx_daily_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_category_reach_within_five_percent(spark, scale):
    base = sf_dir(scale)
    exact = exact_map(base, "SELECT category_id, count(DISTINCT user_id) FROM clean GROUP BY 1")
    got = {r.category_id: r.users_estimate for r in reports.approx_category_reach(spark, base).collect()}
    assert set(got) == set(exact)
    for cat, n in exact.items():
        assert abs(got[cat] - n) <= 0.05 * n, (cat, got[cat], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_items_finds_every_heavy_hitter(spark, scale):
    base = sf_dir(scale)
    counts = exact_map(base, "SELECT item_id, count(*) FROM clean GROUP BY 1")
    total = sum(counts.values())
    got = {r.item_id: r for r in reports.approx_top_items(spark, base).collect()}
    for item, n in counts.items():
        if n >= 0.01 * total:
            assert item in got, item
    for item, r in got.items():
        assert counts[item] >= 0.005 * total
        assert abs(r.est_events - counts[item]) <= 0.001 * total
        assert r.share_estimate == pytest.approx(r.est_events / total)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    base = sf_dir(scale)
    _, rows = duckdb_rows(
        base,
        over_clean_log(
            "SELECT behavior, count(*) FROM clean GROUP BY user_id, behavior "
            "UNION ALL SELECT 'all', count(*) FROM clean GROUP BY user_id"
        ),
    )
    per_behavior = {}
    for b, n in rows:
        per_behavior.setdefault(b, []).append(n)
    got = reports.approx_user_activity_quantiles(spark, base).collect()
    assert {(r.behavior, r.q) for r in got} == {(b, q) for b in per_behavior for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(per_behavior[r.behavior])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, (r.behavior, r.q, r.value)
        lo, hi = min(ranks), max(ranks)
        target = r.q * n
        assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


@pytest.mark.parametrize("scale", SCALES)
def test_sample_users_keeps_whole_users(spark, scale):
    base = sf_dir(scale)
    per_user = exact_map(base, "SELECT user_id, count(*) FROM clean GROUP BY 1")
    sample = reports.sample_users(spark, base)
    got = Counter(r.user_id for r in sample.select("user_id").collect())
    assert got and all(per_user[u] == n for u, n in got.items())
    share = len(got) / len(per_user)
    assert 0.05 < share < 0.15
    if len(per_user) >= 10_000:
        assert 0.09 <= share <= 0.11
    again = reports.sample_users(spark, base).repartition(7, "item_id")
    assert {r.user_id for r in again.select("user_id").distinct().collect()} == set(got)


def brute_force_itemsets(base, min_support=0.03):
    _, rows = duckdb_rows(base, over_clean_log("SELECT DISTINCT user_id, item_id FROM clean WHERE behavior = 'buy'"))
    baskets = {}
    for user, item in rows:
        baskets.setdefault(user, set()).add(item)
    n = len(baskets)
    need = math.ceil(min_support * n - 1e-9)
    out = {}
    level = {frozenset([i]) for b in baskets.values() for i in b}
    size = 1
    while level:
        counted = {s: sum(1 for b in baskets.values() if s <= b) for s in level}
        frequent = {s: c for s, c in counted.items() if c >= need}
        out.update(frequent)
        size += 1
        items = sorted({i for s in frequent for i in s})
        level = {
            frozenset(c)
            for c in itertools.combinations(items, size)
            if all(frozenset(x) in frequent for x in itertools.combinations(c, size - 1))
        }
    return out, n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_itemsets_equal_brute_force(spark, scale):
    base = sf_dir(scale)
    expected, n = brute_force_itemsets(base)
    got = {frozenset(r["items"]): r for r in reports.frequent_itemsets(spark, base).collect()}
    assert set(got) == set(expected)
    for s, r in got.items():
        assert list(r["items"]) == sorted(s)
        assert r.n_baskets == expected[s]
        assert r.support == pytest.approx(expected[s] / n)


@pytest.mark.parametrize("scale", SCALES)
def test_association_rules_equal_brute_force(spark, scale):
    base = sf_dir(scale)
    sets, n = brute_force_itemsets(base)
    expected = {}
    for s, count in sets.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = s - {c}
            conf = count / sets[ante]
            if conf >= 0.2:
                expected[(tuple(sorted(ante)), c)] = (count / n, conf, conf / (sets[frozenset([c])] / n))
    got = {(tuple(r.antecedent), r.consequent): r for r in reports.association_rules(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (support, conf, lift) in expected.items():
        r = got[key]
        assert (r.support, r.confidence, r.lift) == pytest.approx((support, conf, lift))


def test_als_recommendations_shape(spark):
    base = sf_dir("sf0.01")
    recs = reports.als_recommendations(spark, base)
    assert recs.columns == ["user_id", "rank", "item_id", "score"]
    per_user = recs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("item_id").alias("items"),
    )
    bad = per_user.where((F.col("n") > 10) | (F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("items") != F.col("n")))
    assert bad.count() == 0
    assert recs.count() > 0


def test_dashboard_refresh_tables_equal_their_analyses(spark):
    base = sf_dir("sf0.01")
    counts = {r.table_name: r.n_rows for r in reports.dashboard_refresh(spark, base).collect()}
    assert counts["kpi_summary"] == 1
    assert counts["dashboard_cube"] == reports.dashboard_cube(spark, base).count()
    assert counts["top_categories"] == reports.weekly_top_categories(spark, base).count()
    assert counts["repurchase_trend"] == reports.repurchase_trend(spark, base).count()
