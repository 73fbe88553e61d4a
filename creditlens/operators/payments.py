"""Payment behaviour from servicer reports: states, moves between them, seasons, losses and the book's history.

Every loan is followed from one deciding report to the next, in the order of the
reported months, so late reports take their own place. All per-loan steps share
one shuffle and one sort on (application_id, period).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditlens.functions import month_start, nan_to_null

DEFAULT = "default"
STATES = ["current", "1-29", "30-59", "60-89", "90+", DEFAULT]


def by_loan() -> WindowSpec:
    """Each loan's reports in the order of their months."""
    return Window.partitionBy("application_id").orderBy("period")


def payment_state(status: str | Column = "loan_status", late: str | Column = "days_past_due") -> Column:
    """State of a report; NULL if it has no status, or no valid number of days while not in default."""
    status, late = (F.col(c) if isinstance(c, str) else c for c in (status, late))
    behind = F.when(late == 0, "current").when(late < 30, "1-29").when(late < 60, "30-59").when(late < 90, "60-89").otherwise("90+")
    return F.when(status == 1, DEFAULT).when(status.isNotNull() & (late >= 0), behind)


def deciding_reports(updates: DataFrame, period: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The report that counts of each (application_id, period): greatest reported_at, then update_id.

    Several reports or repeated rows leave one. ``period`` may group the months.
    """
    rows = updates if period is None else updates.withColumn("period", period)
    rows = rows.select("application_id", "period", "reported_at", "update_id", *keep)
    order = Window.partitionBy("application_id").orderBy("period", "reported_at", "update_id")
    following = F.lead("period").over(order)
    return rows.withColumn("_next", following).where("_next is null or _next <> period").drop("_next", "reported_at", "update_id")


def state_reports(updates: DataFrame) -> DataFrame:
    """(application_id, period, state, balance) of each loan's deciding report with a state; a missing balance is 0."""
    rows = updates.withColumn("state", payment_state()).where("state is not null")
    rows = rows.withColumn("balance", F.coalesce(nan_to_null("outstanding_balance"), F.lit(0.0)))
    return deciding_reports(rows, keep=["state", "balance"])


def roll_rates(reports: DataFrame) -> DataFrame:
    """Moves from each state to that of the loan's next report, and their share of all moves from it."""
    moves = reports.select(F.col("state").alias("from_state"), F.lead("state").over(by_loan()).alias("to_state")).where("to_state is not null")
    counts = moves.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).cast("bigint").alias("moves"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_state")))


def seasonality(updates: DataFrame) -> DataFrame:
    """Default and late rates of each month, their change within a year, and each calendar month's late index."""
    reports = deciding_reports(updates.where("loan_status is not null"), month_start("period"), ["loan_status", "days_past_due"])
    late = F.col("days_past_due")
    months = reports.groupBy(F.col("period").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("loans"),
        F.count_if(F.col("loan_status") == 1).alias("defaults"),
        F.count_if(late >= 0).alias("known"),
        F.count_if(late > 0).alias("late"),
    )
    # from here on there is one row a month
    rate = lambda part, whole: F.try_divide(part * F.lit(100.0), whole)
    months = months.withColumn("default_rate", rate(F.col("defaults"), F.col("loans"))).withColumn("late_rate", rate(F.col("late"), F.col("known")))
    season = Window.partitionBy(F.month("month"))
    ordered = season.orderBy("month")
    change = lambda c: F.when(F.lag("month").over(ordered) == F.add_months("month", -12), F.col(c) - F.lag(c).over(ordered))
    over = lambda window: F.try_divide(F.sum("late").over(window), F.sum("known").over(window))
    return months.select(
        "month", "loans", "default_rate", change("default_rate").alias("default_change"), "late_rate", change("late_rate").alias("late_change"),
        F.try_divide(over(season), over(Window.partitionBy(F.lit(1)))).alias("late_index"),
    )


def expected_losses(reports: DataFrame, grades: DataFrame) -> DataFrame:
    """Balance of the book per grade and state, and how much of it defaults within a year by the record of such loans.

    ``reports`` come from :func:`state_reports`; ``grades`` has application_id
    and grade. Reports less than a year older than the newest one have not had
    their year yet and don't count as record.
    """
    later = by_loan().rowsBetween(1, Window.unboundedFollowing)
    rows = reports.select(
        "*",
        F.lead("period").over(by_loan()).isNull().alias("latest"),
        F.min(F.when(F.col("state") == DEFAULT, F.col("period"))).over(later).alias("next_default"),
    )
    rows = rows.join(grades, "application_id")
    newest = rows.agg(F.max("period")).first()[0]
    observed = F.col("period") <= F.add_months(F.lit(newest).cast("date"), -12)
    out = rows.groupBy("grade", "state").agg(
        F.count_if("latest").cast("bigint").alias("loans"),
        F.coalesce(F.sum(F.when(F.col("latest"), F.col("balance"))), F.lit(0.0)).alias("balance"),
        F.count_if(observed).cast("bigint").alias("observed"),
        F.count_if(observed & (F.col("next_default") <= F.add_months("period", 12))).cast("bigint").alias("defaulted"),
    ).where("loans > 0")
    chance = F.when(F.col("state") == DEFAULT, F.lit(1.0)).otherwise(F.try_divide(F.col("defaulted"), F.col("observed")))
    return out.withColumn("default_probability", chance).withColumn("expected_loss", F.col("balance") * F.col("default_probability"))


def book_history(reports: DataFrame) -> DataFrame:
    """Per month and state: loans, balance, and how many entered and left since the month before.

    A loan stands at its latest report until the next one. Only changes are
    counted per month and state, and running sums over the months give the
    standing, so a loan costs as many rows as it has reports.
    """
    monthly = deciding_months(reports)
    before = Window.partitionBy("application_id").orderBy("month")
    moves = monthly.select("month", "state", "balance", F.lag("state").over(before).alias("old_state"), F.lag("balance").over(before).alias("old_balance"))
    exact = lambda c: F.coalesce(F.col(c).try_cast("decimal(38,8)"), F.lit(0).cast("decimal(38,8)"))
    moved = F.col("old_state").isNull() | (F.col("old_state") != F.col("state"))
    arriving = F.struct(F.col("state").alias("state"), moved.cast("long").alias("entered"), F.lit(0).cast("long").alias("exited"), exact("balance").alias("balance"))
    leaving = F.struct(F.col("old_state").alias("state"), F.lit(0).cast("long").alias("entered"), moved.cast("long").alias("exited"), (-exact("old_balance")).cast("decimal(38,8)").alias("balance"))
    changes = moves.select("month", F.explode(F.array(arriving, leaving)).alias("c")).where("c.state is not null")
    changes = changes.groupBy("month", "c.state").agg(F.sum("c.entered").alias("entered"), F.sum("c.exited").alias("exited"), F.sum("c.balance").alias("balance"))
    # one row for each month and state
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    grid = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    grid = grid.select("month", F.explode(F.array(*[F.lit(s) for s in STATES])).alias("state"))
    until = Window.partitionBy("state").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    table = grid.join(changes, ["month", "state"], "left").na.fill(0, ["entered", "exited"])
    return table.select(
        "month", "state",
        F.sum(F.col("entered") - F.col("exited")).over(until).cast("bigint").alias("loans"),
        F.coalesce(F.sum("balance").over(until), F.lit(0)).cast("double").alias("balance"),
        F.col("entered").cast("bigint"), F.col("exited").cast("bigint"),
    )


def deciding_months(reports: DataFrame) -> DataFrame:
    """Each loan's last report within a calendar month."""
    month = month_start("period")
    following = F.lead(month).over(by_loan())
    return reports.select("application_id", month.alias("month"), "state", "balance", following.alias("_next")).where("_next is null or _next <> month").drop("_next")
