"""Taking back a day of faulty loads from bronze, silver and the feature table.

Only what the day touched is written anew: its batches of bronze and silver, and
the features of customers who lost or gained a row.  Features are repaired
first and bronze last, and each step starts from what silver and bronze still
hold of the day.  So a run that fails midway can be repeated, and repeating a
finished one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.functions.columns import FEATURE_TABLE_COLUMNS, SILVER_COLUMNS
from txwatch.functions.parsing import utc_date
from txwatch.operators import cleaning
from txwatch.operators.features import behavior_features
from txwatch.plans.features import FEATURES_COMMENT
from txwatch.plans.incremental import BUCKET, CUSTOMER_BUCKETS, FEATURES, SILVER, customer_bucket, read_features
from txwatch.plans.silver import SILVER_COMMENT, bronze
from txwatch.sources.landing import BRONZE, BRONZE_COLUMNS, BRONZE_COMMENT, read_bronze
from txwatch.sources.tables import BATCH, TableStore, cut_lineage


def worst_load_day(records: DataFrame) -> dt.date | None:
    """The UTC load day with the most rejected records, the earliest of equals; null if none was rejected."""
    days = cleaning.rejected_transactions(records).groupBy(utc_date("ingested_at").alias("day")).count()
    worst = days.orderBy(F.desc("count"), "day").first()
    return worst and worst["day"]


def _numbers(rows: DataFrame, partition: str) -> set[int]:
    """The partitions that the rows lie in."""
    return {r[0] for r in rows.select(partition).distinct().collect()}


def _loaded_on(day: dt.date) -> Column:
    return utc_date("ingested_at").eqNullSafe(F.lit(day))


def roll_back(store: TableStore, day: dt.date, buckets: int = CUSTOMER_BUCKETS) -> None:
    """Make the store's bronze, silver and features as if nothing had been loaded on ``day`` (UTC).

    A transaction whose kept copy goes falls back to its next valid copy of
    another day, or disappears if there is none.
    """
    of_day = _loaded_on(day)
    silver = store.read(SILVER)
    removed = cut_lineage(silver.filter(of_day).select("transaction_id", "customer_id", BATCH))
    batches = _numbers(removed, BATCH)
    if batches:
        gone = removed.select("transaction_id", BATCH)
        copies = read_bronze(store).filter(~of_day).join(gone.select("transaction_id"), "transaction_id", "left_semi")
        # A substitute takes the place of the removed row, so that one switch of the batch does both.
        substitutes = cut_lineage(cleaning.clean_transactions(copies).join(gone, "transaction_id").select(*SILVER_COLUMNS, BATCH))
        repaired = silver.filter(~of_day).select(*SILVER_COLUMNS, BATCH).unionByName(substitutes)
        _repair_features(store, repaired, removed.select("customer_id").union(substitutes.select("customer_id")), buckets)
        store.rewrite(repaired.filter(F.col(BATCH).isin(batches)), SILVER, BATCH, batches)
    loads = store.read(BRONZE)
    batches = _numbers(loads.filter(of_day), BATCH)
    if batches:
        store.rewrite(loads.filter(F.col(BATCH).isin(batches) & ~of_day), BRONZE, BATCH, batches)


def _repair_features(store: TableStore, silver: DataFrame, customers: DataFrame, buckets: int) -> None:
    """Replace all feature rows of the customers, some of whom may have none left."""
    changed = cut_lineage(customers.distinct().withColumn(BUCKET, customer_bucket(buckets)))
    touched = _numbers(changed, BUCKET)
    ids = changed.select("customer_id")
    fresh = behavior_features(silver.join(ids, "customer_id", "left_semi")).withColumn(BUCKET, customer_bucket(buckets))
    kept = store.read(FEATURES).filter(F.col(BUCKET).isin(touched)).join(ids, "customer_id", "left_anti")
    # Without rebalancing, every task would write a file for each bucket.
    store.rewrite(fresh.unionByName(kept.select(*fresh.columns)).hint("rebalance", BUCKET), FEATURES, BUCKET, touched)


def build_by_load_day(store: TableStore, records: DataFrame, buckets: int = CUSTOMER_BUCKETS) -> None:
    """Fill an empty store from bronze records, with one batch of bronze and silver per UTC load day."""
    def put(rows: DataFrame, table: str, partition: str, comment: str) -> None:
        # Rebalancing gives a small partition one file and a large one several.
        store.put(rows.hint("rebalance", partition), table, partition, comment)

    load_day = F.unix_date(utc_date("ingested_at"))
    put(records.select(*BRONZE_COLUMNS, load_day.alias(BATCH)), BRONZE, BATCH, BRONZE_COMMENT)
    put(cleaning.clean_transactions(read_bronze(store)).withColumn(BATCH, load_day), SILVER, BATCH, SILVER_COMMENT)
    features = behavior_features(store.read(SILVER), FEATURE_TABLE_COLUMNS)
    put(features.withColumn(BUCKET, customer_bucket(buckets)), FEATURES, BUCKET, FEATURES_COMMENT)


def roll_back_load_day(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The feature table after taking back a load day, by default the one with the most rejected records."""
    store = TableStore.fresh(spark, "rollback")
    build_by_load_day(store, bronze(spark, data_dir))
    day = day or worst_load_day(read_bronze(store))
    if day:
        roll_back(store, day)
    return read_features(store)
