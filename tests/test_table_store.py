"""The versioned table store: invisible until published, newest version wins, per-run inventories."""

from __future__ import annotations

import tempfile

import pytest

from creditlens.sources.tables import TableStore


def test_publication_rules(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(KeyError):
        store.read("facts")
    first = store.write(spark.range(3), "facts", run_id="r1")
    assert first.count() == 3
    pending = store.write_pending(spark.range(10), "facts")
    other = store.write_pending(spark.range(2), "dims")
    # Written but not yet published: readers still see the first version.
    assert store.read("facts").count() == 3
    with pytest.raises(KeyError):
        store.read("dims")
    store.publish([pending, other], run_id="r2")
    assert store.read("facts").count() == 10 and store.read("dims").count() == 2
    assert store.read("facts", run_id="r1").count() == 3
    assert sorted((r.table_name, r.n_rows) for r in store.inventory("r2").collect()) == [("dims", 2), ("facts", 10)]
    assert sorted((r.table_name, r.n_rows) for r in store.inventory("r1").collect()) == [("facts", 3)]


def test_log_keeps_all_batches(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read_log("scores", "a int").collect() == []
    for batch in (range(3), range(3, 5)):
        store.append_log(spark.createDataFrame([(i,) for i in batch], "a int"), "scores")
    assert sorted(r.a for r in store.read_log("scores", "a int").collect()) == [0, 1, 2, 3, 4]
