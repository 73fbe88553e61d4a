"""Star schema: customer and loan dimensions, a calendar dimension and the credit fact.

A profile (six customer or six loan attributes) is compared on raw values, so
NULL equals NULL and NaN equals NaN; its key is the smallest application_id
carrying it. Keys are found with a grouped ``min`` (combined map-side, so a
profile shared by a third of all rows costs one partial row per task) and
attached to the fact by null-safe equi-joins. Spark plans those joins at run
time: adaptive execution broadcasts a dimension only when its measured size is
small, and otherwise splits skewed fact partitions of a hot profile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import flag


def dimension(df: DataFrame, attrs: Sequence[str], key: str, id_col: str = "application_id") -> DataFrame:
    """One row per distinct profile of ``attrs``, keyed by the smallest ``id_col`` having it."""
    return df.groupBy(*attrs).agg(F.min(id_col).cast("bigint").alias(key)).select(key, *attrs)


def attach_key(df: DataFrame, dim: DataFrame, attrs: Sequence[str], key: str) -> DataFrame:
    """Add ``key`` to each row by a null-safe join of its profile to the dimension."""
    d = dim.select(key, *[F.col(a).alias(f"_d_{a}") for a in attrs])
    cond = [F.col(a).eqNullSafe(F.col(f"_d_{a}")) for a in attrs]
    return df.join(d, on=cond, how="inner").drop(*[f"_d_{a}" for a in attrs])


def date_id(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """One row per distinct date: id yyyymmdd, year, month, day, date, English month name, 'YYYY-Qn'."""
    d = F.col("full_date")
    return (
        df.select(F.col(date_col).alias("full_date"))
        .filter(F.col("full_date").isNotNull())
        .distinct()
        .select(
            date_id(d).alias("date_id"),
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
            F.dayofmonth(d).cast("int").alias("day"),
            d.alias("full_date"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("quarter"),
        )
    )


def fact(
    df: DataFrame,
    customer_dim: DataFrame,
    loan_dim: DataFrame,
    customer_attrs: Sequence[str],
    loan_attrs: Sequence[str],
    measures: Sequence[str],
    date_col: str = "application_date",
    id_col: str = "application_id",
) -> DataFrame:
    """One fact row per input row: id, customer_id, loan_id, date_id, measures and default_flag."""
    keyed = attach_key(attach_key(df, customer_dim, customer_attrs, "customer_id"), loan_dim, loan_attrs, "loan_id")
    return keyed.select(
        F.col(id_col).cast("bigint").alias(id_col),
        "customer_id",
        "loan_id",
        date_id(date_col).alias("date_id"),
        *measures,
        flag("loan_status", 1).alias("default_flag"),
    )


def denormalize(
    fact_df: DataFrame,
    customer_dim: DataFrame,
    loan_dim: DataFrame,
    customer_cols: Sequence[str],
    loan_cols: Sequence[str],
    id_col: str = "application_id",
) -> DataFrame:
    """Join the fact back to both dimensions; attributes come from the dimensions, the flag from the fact."""
    f = fact_df.select(id_col, "customer_id", "loan_id", "default_flag")
    c = customer_dim.select("customer_id", *customer_cols)
    lo = loan_dim.select("loan_id", *loan_cols)
    return f.join(c, "customer_id").join(lo, "loan_id").select(id_col, *customer_cols, *loan_cols, "default_flag")


def rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(renames))
