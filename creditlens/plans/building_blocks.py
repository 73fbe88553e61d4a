"""Jobs exposing the building blocks of the star schema and the model inputs one at a time.

Each runs over the whole application table and returns the columns the block
adds, keyed by application_id, so a block can be inspected or reused alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.functions import band, band_order, nan_to_null
from creditlens.operators import model as M
from creditlens.plans.common import applications, current, current_of
from creditlens.plans.star_jobs import customer_dimension, loan_dimension, view_of
from creditlens.sources.tables import TableStore, new_run_id, stage, work_root


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered application table as stored, every row and column."""
    return applications(spark, tables_dir)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the published current-applications table whole with a new version and return it."""
    store = TableStore(spark, work_root(spark, "tables"))
    return store.write(current(spark, tables_dir).drop("default_flag"), "current_applications", new_run_id())


def conform_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current applications' raw columns under warehouse names (credit-bureau fields renamed)."""
    cur = current(spark, tables_dir)
    return cur.select("application_id", *[F.col(c).alias(S.CUSTOMER_RENAMES.get(c, c)) for c in S.RAW_COLUMNS])


def default_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when loan_status = 1, else 0 (NULL included), per current application."""
    return current(spark, tables_dir).select("application_id", "loan_status", "default_flag")


def age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-inclusive age band of each current application; NULL age stays NULL."""
    return current(spark, tables_dir).select(
        "application_id", "person_age", band("person_age", S.AGE_BAND_EDGES, S.AGE_BAND_LABELS).alias("age_band")
    )


def income_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-inclusive income band and its position; NULL or NaN income stays NULL."""
    income = nan_to_null("person_income")
    return current(spark, tables_dir).select(
        "application_id",
        "person_income",
        band(income, S.INCOME_BAND_EDGES, S.INCOME_BAND_LABELS).alias("income_band"),
        band_order(income, S.INCOME_BAND_EDGES).alias("band_order"),
    )


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every delivered row a unique 64-bit id, written once, and report rows against distinct ids.

    ``monotonically_increasing_id`` depends on the partitioning, so the ids are
    fixed by writing the keyed table before anything reads them.
    """
    keyed = stage(applications(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id()), "row_ids")
    return keyed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("row_id").cast("bigint").alias("n_distinct_ids"),
    )


def customer_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct customer profile of current applications with its dimension key."""
    dim = customer_dimension(current(spark, tables_dir)).withColumnsRenamed({v: k for k, v in S.CUSTOMER_RENAMES.items()})
    return dim.select(*S.CUSTOMER_ATTRS, "customer_id")


def loan_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct loan profile of current applications with its dimension key."""
    return loan_dimension(current(spark, tables_dir)).select(*S.LOAN_ATTRS, "loan_id")


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five rows of the analysis view by application_id (a repeatable preview)."""
    rows = applications(spark, tables_dir)
    first = rows.select("application_id").distinct().orderBy("application_id").limit(5)
    return view_of(current_of(rows.join(F.broadcast(first), "application_id", "left_semi"))).orderBy("application_id")


def _encoded(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    feats = M.feature_expressions()
    return current(spark, tables_dir).select("application_id", *[feats[n].alias(n) for n in names])


def encode_prior_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.0 when the earlier-default flag is exactly 'Y', else 0.0."""
    return _encoded(spark, tables_dir, ["prior_default"])


def one_hot_home_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators for MORTGAGE, OWN and RENT (exact text); OTHER and anything else are all zeros."""
    return _encoded(spark, tables_dir, ["home_mortgage", "home_own", "home_rent"])


def one_hot_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six loan-purpose indicators (exact text), no level dropped."""
    return _encoded(spark, tables_dir, [n for n in S.FEATURE_NAMES if n.startswith("intent_")])


def encode_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades A to G as 1 to 7; anything else, NULL included, as 0."""
    return _encoded(spark, tables_dir, ["grade"])
