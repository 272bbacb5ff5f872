"""Cleaning: validation, duplicate collapse, audit, wide table, profile, slicing.

The raw log carries missing values, unknown or oddly cased behaviour codes,
epochs in the wrong unit or far outside the shop's window, negative amounts
and repeated rows. ``clean_behavior_log`` turns it into the canonical table
every analysis reads ("the clean log").

Two entry points exist on purpose:

* :func:`valid_behavior_rows` applies the row-level rules but keeps copies.
  Analyses that only test existence or count distinct values (distinct
  users, earliest time, "did this key ever buy") give the same answer on it
  and skip the duplicate-collapsing shuffle.
* :func:`clean_behavior_log` also collapses copies; analyses that count rows
  or add amounts must use it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shopflow.functions import (
    add_calendar_columns,
    behavior_flags,
    epoch_seconds_to_local,
    normalize_behavior,
    strip_ascii_ws,
)
from shopflow.schema import AMOUNT_TYPE, BEHAVIORS, CANONICAL_COLUMNS, DEFAULT_RULES, EVENT_KEY, ShopRules

ID_COLUMNS = ("user_id", "item_id", "category_id")

# Cleaning outcomes in the order they are tested; the first match wins.
OUTCOMES = ("missing", "bad_value", "bad_time", "duplicate", "kept")


def _missing(raw_behavior: Column) -> Column:
    nulls = [F.col(c).isNull() for c in ID_COLUMNS] + [raw_behavior.isNull(), F.col("ts").isNull()]
    cond = nulls[0]
    for c in nulls[1:]:
        cond = cond | c
    return cond | (strip_ascii_ws(raw_behavior) == F.lit(""))


def _bad_value(behavior: Column) -> Column:
    cond = F.lit(False)
    for c in ID_COLUMNS:
        cond = cond | (F.col(c) < 0)
    return cond | (F.col("amount") < 0) | ~behavior.isin(*BEHAVIORS)


def _bad_time(lo: int, hi: int) -> Column:
    return (F.col("ts") < lo) | (F.col("ts") >= hi)


def valid_behavior_rows(
    log: DataFrame, rules: ShopRules = DEFAULT_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows of ``log`` that pass every row-level rule, copies kept.

    Keeps a row when the three ids, behaviour and ts are present, ids are
    >= 0, the normalised behaviour is a known code, amount is NULL or >= 0,
    and ts (Unix seconds) lies in the rules' window. Returns the canonical
    columns with ``ts`` as shop-local wall clock, then the ``keep`` columns
    of ``log``. The id, amount and time tests are written on stored columns
    so they reach the Parquet reader.
    """
    lo, hi = rules.epoch_bounds()
    behavior = normalize_behavior("behavior")
    return (
        log.where(
            F.col("user_id").isNotNull()
            & F.col("item_id").isNotNull()
            & F.col("category_id").isNotNull()
            & F.col("ts").isNotNull()
            & (F.col("user_id") >= 0)
            & (F.col("item_id") >= 0)
            & (F.col("category_id") >= 0)
            & (F.col("amount").isNull() | (F.col("amount") >= 0))
            & (F.col("ts") >= lo)
            & (F.col("ts") < hi)
        )
        .select(
            "user_id",
            "item_id",
            "category_id",
            behavior.alias("behavior"),
            epoch_seconds_to_local("ts", rules.tz, rules.fixed_offset_seconds()).alias("ts"),
            F.col("amount").cast(AMOUNT_TYPE).alias("amount"),
            *keep,
        )
        .where(F.col("behavior").isin(*BEHAVIORS))
    )


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per event key, keeping the largest amount (NULL only if all are).

    A plain grouped aggregate: partial aggregation on the map side removes
    local copies before the shuffle, and hashing on the full five-column key
    spreads even a very busy user or item over all tasks.
    """
    return rows.groupBy(*EVENT_KEY).agg(F.max("amount").alias("amount")).select(*CANONICAL_COLUMNS)


def clean_behavior_log(log: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """The clean log: valid rows with copies collapsed, ts in shop-local time.

    Columns: user_id, item_id, category_id, behavior, ts (timestamp_ntz),
    amount (decimal(18,2)). Cleaning is idempotent: the output already
    satisfies every rule and has no copies.
    """
    return collapse_copies(valid_behavior_rows(log, rules))


def classify_rows(log: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Every input row with its rejection ``reason`` (NULL when it passes).

    Reasons, first match wins: ``missing``, ``bad_value``, ``bad_time``.
    ``behavior`` is replaced by its normalised form and ``ts`` by the local
    wall clock (NULL when the row is rejected); ``raw_behavior`` and
    ``epoch`` keep the stored values so rejected rows can be inspected.
    """
    lo, hi = rules.epoch_bounds()
    raw_behavior = F.col("behavior")
    behavior = normalize_behavior(raw_behavior)
    reason = (
        F.when(_missing(raw_behavior), F.lit("missing"))
        .when(_bad_value(behavior), F.lit("bad_value"))
        .when(_bad_time(lo, hi), F.lit("bad_time"))
    )
    return log.withColumns(
        {
            "raw_behavior": raw_behavior,
            "epoch": F.col("ts"),
            "reason": reason,
        }
    ).withColumns(
        {
            "behavior": behavior,
            "ts": F.when(
                F.col("reason").isNull(),
                epoch_seconds_to_local("epoch", rules.tz, rules.fixed_offset_seconds()),
            ),
        }
    )


def rejected_rows(log: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """The quarantine: rows failing a rule, as stored, with their ``reason``."""
    return (
        classify_rows(log, rules)
        .where(F.col("reason").isNotNull())
        .select(
            "user_id",
            "item_id",
            "category_id",
            F.col("raw_behavior").alias("behavior"),
            F.col("epoch").alias("ts"),
            "amount",
            *[c for c in log.columns if c not in CANONICAL_COLUMNS],
            "reason",
        )
    )


def cleaning_audit(log: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """``outcome, n_rows``: every input row counted once under its cleaning outcome.

    Outcomes are ``missing``, ``bad_value``, ``bad_time``, ``duplicate`` and
    ``kept``; only those that occur are returned and ``n_rows`` sums to the
    input count. ``kept`` equals the clean log's row count.

    Two aggregations: the first groups rejected rows by reason alone and
    valid rows by event key (partial aggregation collapses both before the
    shuffle); the second, over those groups, turns key groups into one kept
    row plus ``size - 1`` duplicates.
    """
    tagged = classify_rows(log, rules)
    ok = F.col("reason").isNull()
    per_group = tagged.groupBy(
        F.coalesce("reason", F.lit("ok")).alias("stage"),
        *[F.when(ok, F.col(c)).alias(c) for c in EVENT_KEY],
    ).agg(F.count(F.lit(1)).alias("n"))
    per_stage = per_group.groupBy("stage").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_groups")
    )
    outcomes = per_stage.select(
        F.explode(
            F.when(
                F.col("stage") == "ok",
                F.array(
                    F.struct(F.lit("kept").alias("outcome"), F.col("n_groups").alias("n_rows")),
                    F.struct(
                        F.lit("duplicate").alias("outcome"),
                        (F.col("n_rows") - F.col("n_groups")).alias("n_rows"),
                    ),
                ),
            ).otherwise(
                F.array(F.struct(F.col("stage").alias("outcome"), F.col("n_rows").alias("n_rows")))
            )
        ).alias("o")
    ).select("o.outcome", F.col("o.n_rows").cast("bigint").alias("n_rows"))
    return outcomes.where(F.col("n_rows") > 0)


def behavior_wide(clean: DataFrame) -> DataFrame:
    """The wide behaviour table: the clean log plus calendar columns and 0/1 flags.

    Adds event_date, week_start (Monday), weekday (Monday 1 .. Sunday 7),
    hour, and is_pv / is_fav / is_cart / is_buy.
    """
    return behavior_flags(add_calendar_columns(clean))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: ``n_rows, n_null, n_distinct, min_value, max_value``.

    Works on any table, as stored. Minimum and maximum follow the column's
    own order and are rendered as text: integers as digits, decimals with
    their scale, zoned timestamps as UTC ``yyyy-MM-dd HH:mm:ss.SSSSSS``.
    Each column is read and counted on its own, so a shuffle carries its
    distinct values alone and not whole rows.
    """
    return functools.reduce(DataFrame.unionByName, [_profile_column(df, field) for field in df.schema.fields])


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    values = df.select(F.col(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    ).select(
        F.lit(field.name).alias("column_name"),
        "n_rows",
        "n_null",
        "n_distinct",
        _as_text(F.col("least"), field.dataType.typeName()).alias("min_value"),
        _as_text(F.col("most"), field.dataType.typeName()).alias("max_value"),
    )


def _as_text(c: Column, type_name: str) -> Column:
    if type_name == "timestamp":
        from shopflow.functions import instant_to_utc_wall

        return F.date_format(instant_to_utc_wall(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if type_name == "timestamp_ntz":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def slice_events(
    df: DataFrame,
    start: str | None = None,
    end: str | None = None,
    categories: Iterable[int] | DataFrame | Column | None = None,
    behaviors: Iterable[str] | None = None,
) -> DataFrame:
    """The dashboard's filters, combined with AND, over the clean log.

    ``start``/``end`` bound the shop-local date, half-open. ``categories`` is
    a list of ids, a one-column DataFrame of ids (applied as a semi join), or
    a boolean Column over ``category_id``; ``behaviors`` a list of codes.
    ``None`` means no filter; an empty list matches nothing. When ``df`` has
    a stored ``event_date`` column the date filter prunes its partitions.
    """
    out = df
    day = F.col("event_date") if "event_date" in df.columns else F.to_date("ts")
    if start is not None:
        out = out.where(day >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(day < F.lit(end).cast("date"))
    if behaviors is not None:
        codes = list(behaviors)
        out = out.where(F.col("behavior").isin(*codes) if codes else F.lit(False))
    if categories is not None:
        if isinstance(categories, DataFrame):
            ids = categories.select(F.col(categories.columns[0]).alias("category_id")).distinct()
            out = out.join(ids, "category_id", "left_semi")
        elif isinstance(categories, Column):
            out = out.where(categories)
        else:
            ids = list(categories)
            out = out.where(F.col("category_id").isin(*ids) if ids else F.lit(False))
    return out.select(*df.columns)


def item_category_conflicts(clean: DataFrame) -> DataFrame:
    """Items whose clean rows carry more than one category.

    ``item_id, n_rows, n_categories, main_category_id, n_other_rows``; the
    main category has the most rows, ties to the smaller id. Counts rows per
    (item, category) first, so a very busy item reaches the second
    aggregation as one row per category.
    """
    per_cat = clean.groupBy("item_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    per_item = per_cat.groupBy("item_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_categories"),
        F.max(F.struct(F.col("n"), F.negative("category_id").alias("neg_cat"))).alias("top"),
    )
    return per_item.where(F.col("n_categories") >= 2).select(
        "item_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_categories").cast("bigint").alias("n_categories"),
        F.negative("top.neg_cat").alias("main_category_id"),
        (F.col("n_rows") - F.col("top.n")).cast("bigint").alias("n_other_rows"),
    )


def batch_reconciliation(manifest: DataFrame, lines: DataFrame, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Per CSV batch: what became of its latest landing's data lines.

    ``batch_id, landing_id, declared_lines, n_data_lines, n_parse_errors,
    n_rejected, n_valid, n_events, n_shared_events, status``. Every data
    line is counted once: ``n_data_lines = n_parse_errors + n_rejected +
    n_valid``. Rejections apply the log's cleaning rules (CSV lines carry no
    amount). ``n_events`` counts distinct event keys among the batch's valid
    rows; ``n_shared_events`` those also valid in another batch, which the
    load collapses into one row. ``status`` is the landing report's
    (``missing``, ``unknown``, ``short`` or ``ok``), so a batch to
    re-request shows with the lines it lost on the way.

    Lines and valid rows are counted by aggregations per batch (rejected
    lines are the rest); event sharing comes from distinct (event, batch)
    pairs, grouped on the full event key, so neither a large batch nor a
    heavily repeated event meets in one task.
    """
    from shopflow.session import materialize
    from shopflow.sources import landing

    # Four branches read the parsed lines: compute them once.
    parsed = materialize(landing.parse_lines(landing.chosen_lines(manifest, lines), rules))
    valid = valid_behavior_rows(
        parsed.where(F.col("parse_error").isNull()).select(
            *ID_COLUMNS,
            "behavior",
            F.col("epoch").alias("ts"),
            F.lit(None).cast(AMOUNT_TYPE).alias("amount"),
            "batch_id",
        ),
        rules,
        keep=("batch_id",),
    )
    line_counts = parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_data_lines"),
        F.count_if(F.col("parse_error").isNotNull()).alias("n_parse_errors"),
    )
    event_batches = valid.select(*EVENT_KEY, "batch_id").distinct()
    batches_per_event = event_batches.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n_batches"))
    valid_counts = valid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_valid"))
    event_counts = (
        event_batches.join(batches_per_event, list(EVENT_KEY))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("n_batches") > 1).alias("n_shared_events"),
        )
    )
    report = landing.landing_report(manifest, lines).select(
        "batch_id", "chosen_landing_id", "declared_lines", "status"
    )
    counted = {
        c: F.coalesce(c, F.lit(0)).cast("bigint")
        for c in ("n_data_lines", "n_parse_errors", "n_valid", "n_events", "n_shared_events")
    }
    counted["n_rejected"] = counted["n_data_lines"] - counted["n_parse_errors"] - counted["n_valid"]
    order = ("n_data_lines", "n_parse_errors", "n_rejected", "n_valid", "n_events", "n_shared_events")
    return (
        report.join(line_counts, "batch_id", "left")
        .join(valid_counts, "batch_id", "left")
        .join(event_counts, "batch_id", "left")
        .select(
            "batch_id",
            F.col("chosen_landing_id").alias("landing_id"),
            "declared_lines",
            *[counted[c].alias(c) for c in order],
            "status",
        )
    )
