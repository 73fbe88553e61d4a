"""Star-schema jobs: build, publish and read back the dimensions and the fact.

Jobs that must leave a table behind write it to a :class:`TableStore` under the
session's shared checkpoint folder and return the table as written, which also
cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators import star
from creditlens.operators.current import current_applications
from creditlens.operators.profile import missing
from creditlens.plans.common import applications, current
from creditlens.sources.tables import TableStore, new_run_id, stage, work_root

CUSTOMER_COLUMNS = [S.CUSTOMER_RENAMES.get(c, c) for c in S.CUSTOMER_ATTRS]


def customer_dimension(cur: DataFrame) -> DataFrame:
    """dim_customer: customer_id and the six customer attributes under their warehouse names."""
    return star.rename(star.dimension(cur, S.CUSTOMER_ATTRS, "customer_id"), S.CUSTOMER_RENAMES)


def loan_dimension(cur: DataFrame) -> DataFrame:
    """dim_loan: loan_id and the six loan attributes."""
    return star.dimension(cur, S.LOAN_ATTRS, "loan_id")


def credit_fact(cur: DataFrame, dim_customer: DataFrame, dim_loan: DataFrame) -> DataFrame:
    """fact_credit: one row per current application with both keys, the date key and the measures."""
    customer_raw = star.rename(dim_customer, {v: k for k, v in S.CUSTOMER_RENAMES.items()})
    return star.fact(cur, customer_raw, dim_loan, S.CUSTOMER_ATTRS, S.LOAN_ATTRS, S.FACT_MEASURES)


def orphan_keys(fact_df: DataFrame, dim_customer: DataFrame, dim_loan: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact keys missing from their dimension: (key_name, orphans). An application without a date has no date key."""
    c = fact_df.select("customer_id").join(dim_customer.select("customer_id"), "customer_id", "left_anti")
    lo = fact_df.select("loan_id").join(dim_loan.select("loan_id"), "loan_id", "left_anti")
    d = fact_df.select("date_id").where("date_id is not null").join(dim_date.select("date_id"), "date_id", "left_anti")
    return c.agg(F.lit("customer_id").alias("key_name"), F.count(F.lit(1)).alias("orphans")).unionByName(
        lo.agg(F.lit("loan_id").alias("key_name"), F.count(F.lit(1)).alias("orphans"))
    ).unionByName(d.agg(F.lit("date_id").alias("key_name"), F.count(F.lit(1)).alias("orphans")))


def publish_star(apps: DataFrame, store: TableStore, run_id: str | None = None, cur: DataFrame | None = None) -> dict:
    """Write dim_customer, dim_loan, dim_date and fact_credit and publish them together.

    The four tables become visible at once, and only after every fact key has
    been found in its dimension; otherwise the run fails and publishes nothing.
    The result of that search is published with them as orphan_keys, so that an
    audit need not repeat it.

    ``cur`` may pass already-written current applications; otherwise they are derived from ``apps``.
    """
    if cur is None:
        cur = stage(current_applications(apps), "current_applications")
    pending = {
        "dim_customer": store.write_pending(customer_dimension(cur), "dim_customer"),
        "dim_loan": store.write_pending(loan_dimension(cur), "dim_loan"),
        "dim_date": store.write_pending(star.date_dimension(apps, "application_date"), "dim_date"),
    }
    written = {name: p.table for name, p in pending.items()}
    pending["fact_credit"] = store.write_pending(
        credit_fact(cur, written["dim_customer"], written["dim_loan"]), "fact_credit"
    )
    written["fact_credit"] = pending["fact_credit"].table
    orphans = orphan_keys(*(written[t] for t in ("fact_credit", "dim_customer", "dim_loan", "dim_date")))
    pending["orphan_keys"] = store.write_pending(orphans, "orphan_keys")
    problems = pending["orphan_keys"].table.filter("orphans > 0").collect()
    if problems:
        raise RuntimeError(f"fact keys without a dimension row: {problems}")
    store.publish(list(pending.values()), run_id)
    return written


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star schema of current applications and return the fact as written."""
    store = TableStore(spark, work_root(spark, "star_schema"))
    written = publish_star(applications(spark, tables_dir), store, new_run_id())
    return written["fact_credit"]


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the customer dimension of current applications."""
    store = TableStore(spark, work_root(spark, "dimensions"))
    return store.write(customer_dimension(current(spark, tables_dir)), "dim_customer")


def dim_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the loan dimension of current applications."""
    store = TableStore(spark, work_root(spark, "dimensions"))
    return store.write(loan_dimension(current(spark, tables_dir)), "dim_loan")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return the calendar dimension of every distinct application date."""
    store = TableStore(spark, work_root(spark, "dimensions"))
    return store.write(star.date_dimension(applications(spark, tables_dir), "application_date"), "dim_date")


def analysis_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current application's fact joined back to its customer and loan dimension rows."""
    return view_of(current(spark, tables_dir))


def view_of(applications: DataFrame) -> DataFrame:
    """The analysis view of the given current applications alone."""
    cur = stage(applications, "current_applications")
    dc, dl = customer_dimension(cur), loan_dimension(cur)
    f = credit_fact(cur, dc, dl)
    loan_cols = ["loan_intent", "loan_grade", "loan_amnt", "loan_int_rate", "loan_percent_income"]
    return star.denormalize(f, dc, dl, CUSTOMER_COLUMNS, loan_cols)


def complete_case_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows of current applications with none of the twelve raw attributes NULL (NaN kept)."""
    cur = current(spark, tables_dir)
    no_nulls = F.lit(True)
    for c in S.RAW_COLUMNS:
        no_nulls = no_nulls & F.col(c).isNotNull()
    complete = cur.filter(no_nulls)
    return complete.select(
        F.col("application_id").cast("bigint"), *S.FACT_MEASURES, F.col("default_flag").cast("int")
    )


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts per column of dim_customer, dim_loan and fact_credit built from current applications."""
    cur = stage(current(spark, tables_dir), "current_applications")
    dc, dl = customer_dimension(cur), loan_dimension(cur)
    f = credit_fact(cur, dc, dl)
    parts = []
    for name, df in (("dim_customer", dc), ("dim_loan", dl), ("fact_credit", f)):
        m = missing(df, nan=False, with_rows=True)
        parts.append(
            m.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "n_rows",
                F.col("n_missing").alias("n_null"),
                "pct",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
