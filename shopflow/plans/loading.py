"""Load raw CSV lines into the behaviour table, reading only what is new.

Lines come from sources: the batches of a landing area, or files in a folder. The job keeps four tables in its
folder:

* ``parsed``: valid rows by date and source, so that a date can be built again from every source that has rows
  of it;
* ``quarantine``: lines that are malformed or break a rule, by source, with their place and reason;
* ``table``: the clean behaviour table by date, without copies;
* ``loaded``: which version of each source the other three hold.

A run parses the sources whose version is new and builds the dates anew that they have now or had before.
``loaded`` is written last, so a run that stopped is simply done again, and one without news changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cleaning
from shopflow.schema import CANONICAL_COLUMNS, DEFAULT_RULES, ShopRules
from shopflow.session import materialize
from shopflow.sources import landing
from shopflow.sources.stored import read_rows, replace_partitions

ROW_DDL = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp_ntz, amount decimal(18,2), event_date date"
PARSED_DDL = f"{ROW_DDL}, source string"
QUARANTINE_DDL = "origin string, line_no bigint, line string, reason string, source string"
LOADED_DDL = "source string, version string"


def load_changed(given: DataFrame, lines_of: Callable[[DataFrame], DataFrame], folder: str, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Bring the tables in ``folder`` up to date with the sources ``given`` and return the behaviour table.

    ``given`` has one row per ``source`` with the ``version`` of its content now, and columns of its own that
    ``lines_of`` may need: called with the rows of the changed sources, it gives their lines as ``source,
    origin, line_no, line``. Sources that are no longer given stay as they are.
    """
    spark = given.sparkSession
    loaded = read_rows(spark, f"{folder}/loaded", LOADED_DDL, "source")
    changed = materialize(given.join(loaded, ["source", "version"], "left_anti"))
    if not changed.isEmpty():
        parse_into(changed.select("source"), lines_of(changed), folder, rules)
        rest = loaded.join(changed.select("source"), "source", "left_anti")
        materialize(rest.unionByName(changed.select("source", "version"))).write.mode("overwrite").parquet(f"{folder}/loaded")
    return read_rows(spark, f"{folder}/table", ROW_DDL, "user_id")


def parse_into(sources: DataFrame, lines: DataFrame, folder: str, rules: ShopRules) -> None:
    """Replace what ``folder`` holds of ``sources`` by ``lines`` and build the dates anew that this touches."""
    spark = sources.sparkSession
    judged = materialize(judge_lines(lines, rules))
    valid = judged.where("reason is null").withColumn("event_date", F.to_date("ts")).select(*CANONICAL_COLUMNS, "event_date", "source")
    # Partitions that a source had count even if they were emptied: a run may have stopped after that.
    stored = read_rows(spark, f"{folder}/parsed", PARSED_DDL, "event_date").join(sources, "source", "left_semi")
    places = materialize(stored.select("event_date", "source").union(valid.select("event_date", "source")).distinct())
    replace_partitions(valid, places, f"{folder}/parsed")
    replace_partitions(judged.where("reason is not null").select("source", "origin", "line_no", "line", "reason"), sources, f"{folder}/quarantine")
    dates = places.select("event_date").distinct()
    parsed = read_rows(spark, f"{folder}/parsed", PARSED_DDL, "user_id").join(dates, "event_date", "left_semi")
    rows = cleaning.collapse_copies(parsed).withColumn("event_date", F.to_date("ts"))
    replace_partitions(materialize(rows), dates, f"{folder}/table")


def judge_lines(lines: DataFrame, rules: ShopRules) -> DataFrame:
    """Every data line parsed, with the ``reason`` why it is no valid event, if any."""
    parsed = landing.parse_lines(lines.withColumn("raw", F.col("line")), rules)
    as_log = parsed.withColumns({"ts": F.col("epoch"), "amount": F.lit(None).cast("decimal(18,2)")})
    judged = cleaning.classify_rows(as_log.drop("epoch"), rules)
    return judged.withColumn("reason", F.coalesce("parse_error", "reason")).withColumnRenamed("raw", "line")


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``origin, line_no, line, reason`` of every line that was set aside: its file or landing and its number there."""
    return read_rows(spark, f"{folder}/quarantine", QUARANTINE_DDL, "reason").drop("source")


def load_batches(manifest: DataFrame, lines: DataFrame, folder: str, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Load the latest landing of every batch; a later landing replaces its batch's earlier rows only."""
    chosen = landing.latest_landings(manifest).select("batch_id", F.col("chosen_landing_id").alias("landing_id"))
    batches = chosen.select(F.col("batch_id").cast("string").alias("source"), F.col("landing_id").cast("string").alias("version"), "landing_id")

    def lines_of(changed: DataFrame) -> DataFrame:
        return lines.join(changed, "landing_id").select("source", F.col("version").alias("origin"), "line_no", "line")

    return load_changed(batches, lines_of, folder, rules)


def import_csv_files(spark: SparkSession, path: str, folder: str, rules: ShopRules = DEFAULT_RULES) -> DataFrame:
    """Load the CSV file at ``path``, or all files in the folder at ``path``, into the behaviour table.

    Files that were imported before and have not changed since are not read again. A changed file replaces
    the rows it gave earlier; files that are gone or empty keep theirs. Lines end at LF only, and quotes never
    join lines.
    """
    files = landing.csv_files(spark, path)

    def lines_of(changed: DataFrame) -> DataFrame:
        paths = [landing.literal_path(row["path"]) for row in changed.select("path").collect()]  # names for the reader
        return landing.numbered_lines(spark, paths).select(F.md5("path").alias("source"), F.col("path").alias("origin"), "line_no", "line")

    return load_changed(files, lines_of, folder, rules)
