"""Sinks: append, year-partition replace, and versioned tables with upsert.

Parquet files cannot be changed in place, and Spark refuses to overwrite a
folder it is reading. Small keyed tables (the market tables, the refresh
report) are therefore kept as numbered versions ``<table>/v000001``,
``v000002``, ...; a version counts once Spark's job commit has written its
``_SUCCESS`` marker, so a run stopped half-way leaves the previous version in
force and a rerun simply writes the next one. One writer per table is assumed.
The check log is appended to. Sales and requests, which batch jobs and streams
share, are kept by :mod:`immostat.sources.shared`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


class KeyViolation(ValueError):
    """Rows to upsert hold a NULL or repeated key."""


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path itself, as Spark resolves them."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str, folders: bool = True) -> list[str]:
    """Names of the folders (or else the files) in ``path``; none when it does not exist."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath) if bool(status.isDirectory()) == folders]


# Folders and files that this process has written; only these may be removed again.
_MADE_HERE: set[str] = set()


def remember_made(path: str) -> None:
    _MADE_HERE.add(path)


def made_here(path: str) -> bool:
    return path in _MADE_HERE


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder or file that this process has written; anything else is refused."""
    if path not in _MADE_HERE:
        raise ValueError(f"{path} was not written by this run")
    fs, hpath = filesystem(spark, path)
    fs.delete(hpath, True)
    _MADE_HERE.discard(path)


def numbered_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the versions of a table, committed or not, newest first."""
    names = folder_names(spark, table_dir)
    return sorted((int(name[1:]) for name in names if name.startswith("v") and name[1:].isdigit()), reverse=True)


def is_committed(spark: SparkSession, table_dir: str, version: int) -> bool:
    return path_exists(spark, f"{version_path(table_dir, version)}/{_SUCCESS}")


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of the committed versions of a versioned table, oldest first."""
    return [v for v in reversed(numbered_versions(spark, table_dir)) if is_committed(spark, table_dir, v)]


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:06d}"


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    newest = next((v for v in numbered_versions(spark, table_dir) if is_committed(spark, table_dir, v)), None)
    return None if newest is None else version_path(table_dir, newest)


def read_versioned(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a table; an empty frame of ``schema``, or None, when absent."""
    path = current_version_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(path)


def write_versioned(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    # numbers of uncommitted versions are skipped too, so no folder is reused
    path = version_path(table_dir, max(numbered_versions(df.sparkSession, table_dir), default=0) + 1)
    df.write.mode("errorifexists").parquet(path)
    remember_made(path)
    return path


def key_problems(updates: DataFrame, keys: list[str]) -> tuple[int, int]:
    """(number of repeated keys, number of rows with a NULL key part), in one aggregate.

    Every value of the rows is computed on the way, so one that can't be fails here.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    row = (
        updates.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.xxhash64(*updates.columns)).alias("values"))
        .agg(
            F.count_if(F.col("n") > 1).alias("repeated"),
            F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("null_rows"),
            F.max("values"),
        )
        .first()
    )
    return int(row["repeated"]), int(row["null_rows"])


def assert_valid_keys(updates: DataFrame, keys: list[str]) -> None:
    """Raise :class:`KeyViolation` on a repeated key or a NULL part of one."""
    repeated, null_rows = key_problems(updates, keys)
    if repeated or null_rows:
        raise KeyViolation(
            f"key ({', '.join(keys)}): {repeated} repeated value(s), {null_rows} row(s) with a NULL part"
        )


def upsert(
    spark: SparkSession, table_dir: str, updates: DataFrame, keys: list[str], null_safe: bool = False
) -> str:
    """Insert new keys and replace every non-key column of matched keys.

    Matched rows are replaced whole, NULLs included; rows of other keys are
    kept; nothing is deleted. A NULL or repeated key in ``updates`` raises
    before anything is written, unless ``null_safe``: then NULL is a key value
    of its own that matches NULL. The table is created on first use. Returns
    the path of the new version. Upserting the same rows twice gives the same
    table.
    """
    updates = updates.persist()
    try:
        if null_safe:
            repeated, _ = key_problems(updates, keys)
            if repeated:
                raise KeyViolation(f"key ({', '.join(keys)}): {repeated} repeated value(s)")
        else:
            assert_valid_keys(updates, keys)
        current = read_versioned(spark, table_dir)
        if current is None:
            merged = updates
        else:
            incoming = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
            if null_safe:
                cond = [current[k].eqNullSafe(incoming[f"_new_{k}"]) for k in keys]
            else:
                cond = [current[k] == incoming[f"_new_{k}"] for k in keys]
            kept = current.join(incoming, on=reduce(lambda a, b: a & b, cond), how="left_anti")
            merged = kept.unionByName(updates.select(*current.columns))
        return write_versioned(merged, table_dir)
    finally:
        updates.unpersist()


def with_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Rows in the layout of ``schema``, as an insert by column list gives them.

    Columns come in the schema's order, cast strictly to its types; a column
    the frame lacks takes its default expression (a generated id, the current
    time, ...) or NULL.
    """
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Discard the table's rows and reload it with ``df`` (a new version)."""
    return write_versioned(df, table_dir)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows, without de-duplication, creating the table on first use."""
    df.write.mode("append").parquet(path)
