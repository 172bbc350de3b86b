"""Stage tables: versions that readers can use at any time, and tables that grow by batches."""

import os
import threading

from pyspark.sql import functions as F

from txwatch.sources.tables import BATCH, TableStore


def _files(store, table):
    return {os.path.join(d, f) for d, _, files in os.walk(store.location(table).removeprefix("file:")) for f in files if f.endswith(".parquet")}


def test_readers_always_find_a_complete_table(spark):
    store = TableStore.fresh(spark, "versions")
    numbers = spark.range(100).repartition(4)
    store.refresh(numbers, "numbers")
    stop, seen, errors = threading.Event(), set(), []

    def read():
        while not stop.is_set():
            try:
                seen.add(len(store.read("numbers").columns))
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(10):
        store.refresh(numbers.withColumn("more", F.lit(1)), "numbers")
        store.refresh(numbers, "numbers")
    stop.set()
    reader.join()
    assert not errors and seen <= {1, 2}


def test_a_refresh_replaces_rows_schema_and_files(spark):
    store = TableStore.fresh(spark, "versions")
    store.refresh(spark.range(5).coalesce(1), "numbers", "It's a comment")
    first = _files(store, "numbers")
    again = store.refresh(store.read("numbers").select((F.col("id") * 2).cast("string").alias("text")).coalesce(1), "numbers")
    assert again.dtypes == [("text", "string")] and sorted(r.text for r in store.read("numbers").collect()) == ["0", "2", "4", "6", "8"]
    # Readers of the first version can finish; then its files go.
    assert first < _files(store, "numbers")
    store.remove_replaced()
    assert len(_files(store, "numbers")) == 1 and not first & _files(store, "numbers")
    assert spark.catalog.getTable(store.name("numbers")).description == "It's a comment"


def test_a_replayed_batch_is_seen_once(spark):
    store = TableStore.fresh(spark, "batches")
    batch = lambda first, number: spark.range(first, first + 3).withColumn(BATCH, F.lit(number))
    for first, number in ((0, 0), (10, 1), (20, 1)):
        store.put(batch(first, number), "numbers", BATCH)
    store.append(spark.range(30, 32), "numbers")
    assert sorted(r.id for r in store.read("numbers").collect()) == [0, 1, 2, 20, 21, 22, 30, 31]
    assert store.partitions("numbers") == {0, 1, 2}
    # A later run finds the table by name.
    later = TableStore(spark, store.root, store.namespace)
    later.append(spark.range(40, 41), "numbers")
    assert later.read("numbers").count() == 9
