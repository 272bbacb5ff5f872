"""Sinks: partitioned Parquet tables with partition-level replacement, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(
    df: DataFrame, path: str, partition_by: str | list[str], whole_table: bool = False
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Only partitions present in ``df`` are replaced (dynamic partition
    overwrite), so a rerun or a later delivery rewrites what it touches and
    leaves every other partition alone. With ``whole_table`` the table is
    replaced, so partitions that ``df`` no longer has go too.

    Rows are rebalanced on the partition columns before the write. Writing
    straight from upstream tasks would leave every task with a file for each
    date it holds (tasks x dates small files on a large cluster); a plain
    repartition by date would put one busy date into one task. Rebalancing
    hashes rows by date and lets adaptive execution split a large date into
    advisory-size pieces and merge small ones, so file count follows data
    volume.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table written by :func:`write_partitioned`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8, comma-separated CSV with a header line per file.

    Writing again replaces the folder's contents. Dates are written as
    yyyy-MM-dd and NULLs as empty fields.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with explicit column types."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )
