"""Tables kept up to date file by file equal those made from all files at once."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from creditlens import schema as S
from creditlens.operators.current import current_applications
from creditlens.operators.incremental import upsert_latest
from creditlens.plans import reference_sql, refresh_jobs, stream_jobs
from creditlens.plans.common import applications
from creditlens.sources.inputs import Inputs
from tests.compare import _norm, assert_same


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


class Folder:
    """A folder of tables that receives more files day by day."""

    def __init__(self):
        self.path = tempfile.mkdtemp(prefix="landed-")

    def add(self, name: str, rows) -> str:
        made = os.path.join(tempfile.mkdtemp(prefix="made-"), "out")
        rows.coalesce(1).write.parquet(made)
        (part,) = [f for f in os.listdir(made) if f.endswith(".parquet")]
        os.makedirs(f"{self.path}/{name}.parquet", exist_ok=True)
        return shutil.copy(f"{made}/{part}", f"{self.path}/{name}.parquet/")


def test_upsert_is_idempotent_and_ignores_older_rows(spark, small_dir):
    apps = applications(spark, small_dir)
    later = apps.filter(F.to_date("received_at") >= F.lit("2025-06-01").cast("date"))
    early = apps.filter(F.to_date("received_at") < F.lit("2025-06-01").cast("date"))
    base = upsert_latest(early.limit(0), early, "application_id", ["received_at"])
    once = upsert_latest(base, later, "application_id", ["received_at"])
    twice = upsert_latest(once, later, "application_id", ["received_at"])
    stale = upsert_latest(twice, early, "application_id", ["received_at"])
    assert _rows(once) == _rows(twice) == _rows(stale)


def _profile_keys(store) -> dict[str, dict]:
    """Of both dimensions, the key of each profile; no two profiles share one."""
    out = {}
    for name, key in (("dim_customer", "customer_id"), ("dim_loan", "loan_id")):
        rows = [tuple(_norm(v) for v in r) for r in store.read(name).collect()]
        out[name] = {row[1:]: row[0] for row in rows}
        assert len(out[name]) == len({row[0] for row in rows}) == len(rows)
    return out


def test_daily_batches(spark, small_dir):
    """Single days after a first delivery; keys stay, and later batches get greater ones."""
    apps, folder = applications(spark, small_dir), Folder()
    day = F.to_date("received_at")
    days = [r[0] for r in apps.where(day >= F.lit("2025-01-01").cast("date")).select(day.alias("d")).distinct().sort("d").limit(4).collect()]
    parts = [apps.where(day < F.lit(days[0])), *[apps.where(day == F.lit(d)) for d in days]]
    # a correction (made up for the test) that comes with the application's first version, and an older row that comes late
    first = parts[1].limit(1)
    corrected = first.withColumn("loan_amnt", F.lit(123.0)).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 SECOND"))
    late = first.withColumn("loan_amnt", F.lit(77.0)).withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 9 DAYS"))
    parts[1], parts[3] = parts[1].unionByName(corrected), parts[3].unionByName(late)
    seen: dict[str, dict] = {"dim_customer": {}, "dim_loan": {}}
    for part in parts:
        folder.add("loan_applications", part)
        fact = refresh_jobs.incremental_star_refresh(spark, folder.path)
        assert _rows(fact) == _rows(refresh_jobs.incremental_star_refresh(spark, folder.path))
        store = Inputs(spark, "incremental_star", folder.path, ["loan_applications"]).store
        keys = _profile_keys(store)
        for name, known in seen.items():
            fresh = [k for profile, k in keys[name].items() if profile not in known]
            assert known.items() <= keys[name].items()
            assert not known or not fresh or min(fresh) > max(known.values())
        seen = keys
        assert _rows(refresh_jobs.upsert_applications(spark, folder.path)) == _rows(current_applications(applications(spark, folder.path)))
    current = {r.application_id: r for r in current_applications(applications(spark, folder.path)).collect()}
    assert fact.count() == len(current)
    for r in fact.collect():
        now = current[r.application_id]
        assert seen["dim_customer"][tuple(_norm(now[c]) for c in S.CUSTOMER_ATTRS)] == r.customer_id
        assert seen["dim_loan"][tuple(_norm(now[c]) for c in S.LOAN_ATTRS)] == r.loan_id


def test_backlog_keys_follow_the_batches(spark, odd_dir):
    """All batches at once: a profile's key is greater than those of every earlier batch."""
    refresh_jobs.incremental_star_refresh(spark, odd_dir)
    store = Inputs(spark, "incremental_star", odd_dir, ["loan_applications"]).store
    keys, first = _profile_keys(store), {}
    for r in applications(spark, odd_dir).collect():
        batch = max("2024-12-31", str(r.received_at.date()))
        profile = tuple(_norm(r[c]) for c in S.LOAN_ATTRS)
        first[profile] = min(batch, first.get(profile, batch))
    ordered = sorted((first[profile], key) for profile, key in keys["dim_loan"].items())
    assert [key for _, key in ordered] == sorted(key for _, key in ordered)


def test_status_is_merged_into_what_exists(spark, small_dir):
    """Half the applications and reports first, then the rest: quarantined reports count once their application lands."""
    apps, updates, folder = applications(spark, small_dir), spark.read.parquet(f"{small_dir}/status_updates.parquet"), Folder()
    for half in (0, 1):
        folder.add("loan_applications", apps.where(F.col("application_id") % 2 == half))
        folder.add("status_updates", updates.where(F.col("update_id") % 2 == half))
        got = refresh_jobs.merge_status_updates(spark, folder.path)
        held = Inputs(spark, "loan_status", folder.path, ["loan_applications", "status_updates"]).store.read("quarantined_reports")
        known = {r[0] for r in applications(spark, folder.path).select("application_id").distinct().collect()}
        assert held.count() == sum(r[0] not in known for r in spark.read.parquet(f"{folder.path}/status_updates.parquet").select("application_id").collect())
    assert_same(got, small_dir, reference_sql("merge_status_updates"))


@pytest.mark.parametrize("job", [refresh_jobs.upsert_applications, refresh_jobs.incremental_star_refresh, stream_jobs.stream_application_scoring])
def test_replaced_input_starts_anew(spark, small_dir, job):
    apps, folder = applications(spark, small_dir), Folder()
    name = "loan_applications"
    target = f"{folder.path}/{name}.parquet"
    if job is stream_jobs.stream_application_scoring:  # a stream reads single files of the folder
        made = folder.add("made", apps)
        shutil.copy(made, target)
        assert job(spark, folder.path).count() == apps.select("application_id").distinct().count()
        half = apps.where("application_id % 2 = 0")
        shutil.copy(folder.add("made", half), target)
    else:
        old = folder.add(name, apps)
        assert job(spark, folder.path).count() == apps.select("application_id").distinct().count()
        half = apps.where("application_id % 2 = 0")
        shutil.copy(folder.add("made", half), old)
    shutil.rmtree(f"{folder.path}/made.parquet")
    spark.catalog.refreshByPath(folder.path)
    assert job(spark, folder.path).count() == half.select("application_id").distinct().count()
