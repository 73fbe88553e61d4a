"""Parse raw CSV export files delivered as one row per text line.

Each ``file_name``'s lines, in ``line_no`` order, form one CSV file whose
first line is the header. Parsing stays in Spark SQL functions:

* one trailing carriage return is removed from every line and a byte-order
  mark from the header;
* empty data lines are skipped;
* fields split on commas outside double quotes, and enclosing quotes are
  removed (the inner text is kept as it is); a double quote without a
  closing partner is an ordinary character;
* a line is rejected when it does not have exactly twelve fields, or when a
  non-empty numeric field is not a valid number of its column's type: INT is
  an optional minus and ASCII digits within range; DOUBLE is a finite decimal
  with an optional exponent (NaN and infinity are rejected);
* empty fields become NULL; text keeps its case and spaces.

Values are mapped to columns by the file's own header. Files whose header is
the standard one need no lookup; only files with a different header are
joined to their header, and adaptive execution broadcasts that join only when
the set of such headers proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens import schema as S

# One field after its leading comma: quoted chunks ("..."), characters other
# than comma and quote, or a lone quote. Matching ',' + line with it yields the
# fields in one linear scan. Possessive repeats keep no way back, so a field of
# any length needs no stack.
FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++|")*+)'
INT_PATTERN = r"\A-?[0-9]+\z"
DOUBLE_PATTERN = r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
BYTE_ORDER_MARK = "\ufeff"

ACCEPTED_COLUMNS = ["file_name", "line_no", *S.RAW_COLUMNS]


def split_fields(text: Column) -> Column:
    """CSV fields of a line, with enclosing double quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.regexp_replace(f, r'(?s)\A"(.*)"\z', "$1"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line, text): text without one trailing CR, and without a BOM on line 1."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")).otherwise(text)
    return lines.select("file_name", "line_no", "line", text.alias("text"))


def _typed(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is_valid) of one field string; an empty field is a valid NULL."""
    present = value.isNotNull() & (value != F.lit(""))
    if isinstance(dtype, T.IntegerType):
        cast = F.when(present & value.rlike(INT_PATTERN), value.try_cast("int"))
        return cast, ~present | cast.isNotNull()
    if isinstance(dtype, T.DoubleType):
        cast = F.when(present & value.rlike(DOUBLE_PATTERN), value.try_cast("double"))
        return cast, ~present | (cast.isNotNull() & ~F.isnan(cast) & (F.abs(cast) != F.lit(float("inf"))))
    return F.when(present, value), F.lit(True)


def parse_landing(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its parsed columns, ``accepted`` flag and ``reject_reason``.

    The parse runs as a few narrow projections (fields, field strings, typed
    values with validity flags, verdict) so every expression stays small and
    inside generated code.
    """
    cleaned = clean_lines(lines)
    headers = cleaned.filter(F.col("line_no") == 1).select("file_name", split_fields(F.col("text")).alias("header"))
    standard = F.array(*[F.lit(c) for c in S.RAW_COLUMNS])
    custom = headers.filter(~(F.col("header") == standard))
    data = cleaned.filter((F.col("line_no") > 1) & (F.col("text") != ""))
    data = data.join(custom, "file_name", "left").select(
        "file_name", "line_no", "line", "header", split_fields(F.col("text")).alias("fields")
    )
    strings = data.select(
        "file_name",
        "line_no",
        "line",
        F.size("fields").alias("_n_fields"),
        *[
            F.when(F.col("header").isNull(), F.get(F.col("fields"), i))
            .otherwise(F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1))
            .alias(f"_v{i}")
            for i, c in enumerate(S.RAW_COLUMNS)
        ],
    )
    typed_cols, flags = [], []
    for i, c in enumerate(S.RAW_COLUMNS):
        value, ok = _typed(F.col(f"_v{i}"), S.RAW_TYPES[c])
        typed_cols.append(value.cast(S.RAW_TYPES[c]).alias(c))
        flags.append(ok.alias(f"_ok{i}"))
    typed = strings.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", "_n_fields", *typed_cols, *flags)
    all_valid = F.lit(True)
    for i in range(len(S.RAW_COLUMNS)):
        all_valid = all_valid & F.col(f"_ok{i}")
    right_count = F.col("_n_fields") == F.lit(len(S.RAW_COLUMNS))
    reason = F.when(~right_count, F.concat(F.lit("field count "), F.col("_n_fields").cast("string"))).when(
        ~all_valid, F.lit("invalid number")
    )
    return typed.select(
        "file_name",
        "line_no",
        "line",
        *S.RAW_COLUMNS,
        reason.alias("reject_reason"),
    ).withColumn("accepted", F.col("reject_reason").isNull())


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("accepted").select(*ACCEPTED_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("accepted")).select("file_name", "line_no", "line", "reject_reason")


def rejects_by_file(lines: DataFrame) -> DataFrame:
    """Per file: data lines read, accepted, rejected, and empty lines skipped (header not counted)."""
    cleaned = clean_lines(lines)
    per_file_empty = cleaned.groupBy("file_name").agg(
        F.count_if((F.col("line_no") > 1) & (F.col("text") == "")).cast("bigint").alias("empty_lines")
    )
    parsed = parse_landing(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_lines"),
        F.count_if("accepted").cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
    )
    out = per_file_empty.join(parsed, "file_name", "left")
    return out.select(
        "file_name",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "empty_lines",
    )
