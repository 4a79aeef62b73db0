"""Upsert, versioned tables and year-partition replacement."""

from __future__ import annotations

import os

import pytest
from immostat.sources.store import KeyViolation, committed_versions, read_versioned, upsert


def _table(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_replaces_matched_rows_even_with_null(spark, scratch):
    target = f"{scratch}/t"
    upsert(spark, target, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), ["k"])
    updates = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    upsert(spark, target, updates, ["k"])
    first = _table(read_versioned(spark, target))
    assert first == sorted([("a", 1), ("b", None), ("c", 3)], key=str)
    upsert(spark, target, updates, ["k"])
    assert _table(read_versioned(spark, target)) == first


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_upsert_rejects_bad_keys_and_writes_nothing(spark, scratch, rows):
    target = f"{scratch}/t"
    with pytest.raises(KeyViolation):
        upsert(spark, target, spark.createDataFrame(rows, "k string, v int"), ["k"])
    assert committed_versions(spark, target) == []
    assert not os.path.exists(target)


def test_null_safe_upsert_matches_null(spark, scratch):
    target = f"{scratch}/t"
    upsert(spark, target, spark.createDataFrame([(None, 1), ("a", 1)], "k string, v int"), ["k"], null_safe=True)
    upsert(spark, target, spark.createDataFrame([(None, 5)], "k string, v int"), ["k"], null_safe=True)
    assert _table(read_versioned(spark, target)) == sorted([(None, 5), ("a", 1)], key=str)


def test_uncommitted_version_is_ignored(spark, scratch):
    target = f"{scratch}/t"
    upsert(spark, target, spark.createDataFrame([("a", 1)], "k string, v int"), ["k"])
    os.makedirs(f"{target}/v000002")  # a version whose write stopped before its commit
    assert _table(read_versioned(spark, target)) == [("a", 1)]
    upsert(spark, target, spark.createDataFrame([("a", 2)], "k string, v int"), ["k"])
    assert committed_versions(spark, target) == [1, 3]
    assert _table(read_versioned(spark, target)) == [("a", 2)]


def test_tables_missing_a_column_are_refused(spark, scratch):
    from immostat.sources.tables import MissingColumns, read_sales

    from .rows import golden_sales

    golden_sales(spark).drop("type_local").write.parquet(f"{scratch}/mutations.parquet")
    with pytest.raises(MissingColumns, match="type_local"):
        read_sales(spark, scratch)


def test_tables_with_a_retyped_column_are_refused(spark, scratch):
    from pyspark.sql import functions as F

    from immostat.sources.tables import MissingColumns, read_sales

    from .rows import golden_sales

    golden_sales(spark).withColumn("valeur_fonciere", F.col("valeur_fonciere").cast("double")).write.parquet(
        f"{scratch}/mutations.parquet"
    )
    with pytest.raises(MissingColumns, match="valeur_fonciere"):
        read_sales(spark, scratch)
