"""Readers for the shop's stored tables.

Each table is one Parquet dataset named ``<table>.parquet`` inside a base
folder. Reads use the declared schema (no inference), so a scan reads only
the columns a plan uses and range filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_log")


def partner_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "partner_events")


def behavior_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_codes")


def batch_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "batch_manifest")


def behavior_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "behavior_lines")
