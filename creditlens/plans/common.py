"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.functions import flag
from creditlens.operators.current import current_applications
from creditlens.sources.tables import read_table


def applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications with the 0/1 default flag."""
    return current_applications(applications(spark, tables_dir)).withColumn("default_flag", flag("loan_status", 1))


def current_of(df: DataFrame) -> DataFrame:
    return current_applications(df).withColumn("default_flag", flag("loan_status", 1))
