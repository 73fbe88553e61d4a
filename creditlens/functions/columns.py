"""Reusable column expressions.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed by ``clean_text`` at both ends of a value.
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim white space and upper-case, so ' rent' and 'Rent' read RENT.

    NULL stays NULL and empty text stays empty.
    """
    return F.upper(F.trim(_col(c), F.lit(WHITE_SPACE)))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so statistics and rules treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns; text is never NaN."""
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def flag(c: str | Column, positive=1) -> Column:
    """1 when the column equals ``positive``, else 0 (NULL included)."""
    return F.when(_col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number with lower-inclusive bands.

    ``labels[0]`` covers everything below ``edges[0]``, ``labels[i]`` the range
    ``[edges[i-1], edges[i])`` and the last label everything from the last edge.
    NULL gives NULL; callers turn NaN into NULL first.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1]):
        expr = expr.when(col < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_order(c: str | Column, edges: Sequence[float]) -> Column:
    """Position 1..len(edges)+1 of a number's band; NULL for NULL."""
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("int"))
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(col < F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def quarter_label(c: str | Column) -> Column:
    """'YYYY-Qn' of a date, e.g. '2024-Q1'."""
    col = _col(c)
    return F.concat(F.year(col).cast("string"), F.lit("-Q"), F.quarter(col).cast("string"))


def utc_date(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone.

    Timestamps without time zone are taken as UTC wall-clock values.
    """
    col = _col(c)
    if isinstance(data_type, T.TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
    return F.to_date(col)


def split_bucket(key: str | Column, seed: int = 42) -> Column:
    """Hash bucket 0..99 of a key: first 8 hex digits of MD5('<seed>:<key>') mod 100.

    The bucket depends only on the key, so every copy or version of a row falls
    on the same side of a split whatever the partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)).cast("int")


def null_safe_key(cols: Sequence[str]) -> Column:
    """A struct of the columns, usable as one grouping or join key.

    Grouping and ``eqNullSafe`` treat NULL as equal to NULL and NaN as equal to
    NaN, which is how profiles are compared.
    """
    return F.struct(*[F.col(c) for c in cols])
