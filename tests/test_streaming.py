"""Streaming jobs: results equal the batch jobs, across a stop and a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from immostat.operators.market import commune_market, raw_price_outliers
from immostat.operators.monitoring import daily_request_volume
from immostat.operators.requests import distinct_requests
from immostat.operators.valuation import baseline_estimate
from immostat.sources.store import read_versioned
from immostat.sources.tables import read_requests, read_sales, table_path
from immostat.streaming import requests as RS
from immostat.streaming import sales as SS

from .conftest import data_dir

NOW = dt.datetime(2025, 6, 1, 0, 0, 0)
SCALE = "sf0.001"


def _split(table: str, folder: str, parts: int) -> list[str]:
    """Cut a source table into ``parts`` files in arrival order."""
    data = pq.read_table(table_path(data_dir(SCALE), table))
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def _feed(files: list[str], inbox: str) -> None:
    os.makedirs(inbox, exist_ok=True)
    for path in files:
        shutil.copy(path, inbox)


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the query stopped right after its sink wrote."""
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def _run_twice(files, inbox, checkpoint, start):
    """Process half the files, simulate a stop, then restart on all of them."""
    half = len(files) // 2
    _feed(files[:half], inbox)
    start()
    _drop_last_commit(checkpoint)
    _feed(files[half:], inbox)
    start()


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_commune_market_stream_equals_batch(spark, scratch):
    files = _split("mutations", f"{scratch}/src", 4)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/market", f"{scratch}/ck"
    _run_twice(files, inbox, ck, lambda: SS.start_commune_market(SS.read_sales_stream(spark, inbox, max_files_per_trigger=1), table, ck))
    expected = commune_market(read_sales(spark, data_dir(SCALE)), 2024)
    got = read_versioned(spark, table).select(*expected.columns)
    assert _multiset(got) == _multiset(expected)


def test_outlier_count_stream_equals_batch(spark, scratch):
    files = _split("mutations", f"{scratch}/src", 3)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/outliers", f"{scratch}/ck"
    _run_twice(files, inbox, ck, lambda: SS.start_raw_outlier_count(SS.read_sales_stream(spark, inbox, max_files_per_trigger=1), table, ck))
    expected = raw_price_outliers(read_sales(spark, data_dir(SCALE)), 2024).groupBy(F.col("date_mutation").alias("day")).agg(
        F.count(F.lit(1)).alias("outliers"))
    assert _multiset(read_versioned(spark, table)) == _multiset(expected)


def test_daily_volume_stream_equals_batch(spark, scratch):
    files = _split("estimation_requests", f"{scratch}/src", 5)
    inbox, table, ck = f"{scratch}/inbox", f"{scratch}/volume", f"{scratch}/ck"
    _run_twice(files, inbox, ck, lambda: RS.start_daily_request_volume(RS.read_request_stream(spark, inbox, max_files_per_trigger=1), table, ck))
    expected = daily_request_volume(distinct_requests(read_requests(spark, data_dir(SCALE))))
    assert _multiset(read_versioned(spark, table).select("day", "n_requests")) == _multiset(expected)
