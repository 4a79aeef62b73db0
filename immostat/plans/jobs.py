"""End-to-end jobs: the daily market refresh, the indicator import and request processing.

Each job is a plain sequence of Spark actions; a stage starts only once the
previous call has returned. Every stage is idempotent, so a job stopped at
any point can simply be run again:

* sales are loaded by replacing whole years in one commit;
* keyed tables are upserted into a new committed version;
* requests are appended only for ids not stored yet;
* check results are appended with ids after the log's maximum, and the gate
  reads them back from the log, so a failure is always logged first.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.functions.casts import strict_cast
from immostat.functions.time import utc_instant, wall_clock
from immostat.operators.filters import filter_year
from immostat.operators.indicators import MEASURES, YEARLY_KEYS, indicator_history, latest_lines, normalize_indicators
from immostat.operators.market import commune_market, finish_segments, segment_partials
from immostat.operators.monitoring import refresh_report
from immostat.operators.price_model import PriceModel, home_features, learn_prices, load_model
from immostat.operators.quality import (
    Check,
    check_non_empty,
    check_not_null,
    check_ranges,
    check_raw_outliers,
    evaluate_checks,
    next_log_id,
    quality_gate,
)
from immostat.operators.requests import distinct_requests, purge_older_than, stored_requests
from immostat.operators.valuation import valuation_report
from immostat.plans.warehouse import Warehouse
from immostat.schemas import SALES_FIELDS, STORED_REQUEST_SCHEMA, SUBMITTED_REQUEST_COLUMNS
from immostat.sources.shared import (
    append_shared,
    current_state,
    read_parts,
    read_shared,
    replace_shared_partitions,
    swap_parts,
    write_part,
)
from immostat.sources.store import append_rows, read_versioned, replace_table, upsert

SALES_TABLE = "dvf_full_raw"
SALES_OF_YEAR = "dvf_full_raw_of_year"
MARKET_TABLE = "market"


def check_tables(sales: DataFrame, market: DataFrame, year: int = 2024) -> dict[str, DataFrame]:
    """The tables the check suites read. The year's sales are a separate table,
    so the outlier count reads only that partition of a stored sales table,
    while the row count of all sales needs no column data."""
    return {SALES_TABLE: sales, SALES_OF_YEAR: filter_year(sales, year), MARKET_TABLE: market}


def utc_now() -> dt.datetime:
    """The current UTC time without a zone, the clock of every job."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def batch_time(batch: DataFrame) -> dt.datetime:
    """The newest ``created_at`` of a request batch (the clock when it has none).

    A reproducible processing time for a batch handled right after its last
    submission. One aggregate, one value back.
    """
    newest = batch.agg(F.max("created_at")).first()[0]
    return newest if newest is not None else utc_now()


def typed_sales(lines: DataFrame) -> DataFrame:
    """The 40 sale columns in the documented order, cast strictly to their types,
    plus ``annee``, the year of sale. A value that does not fit fails the job."""
    given = {f.name: f.dataType for f in lines.schema.fields}
    cols = [
        (F.col(name) if given.get(name) == dtype else strict_cast(F.col(name), dtype.simpleString(), name)).alias(name)
        for name, dtype in SALES_FIELDS
    ]
    return lines.select(*cols).withColumn("annee", F.year("date_mutation"))


def ingest_sales(lines: DataFrame, warehouse: Warehouse, files_per_year: int | None = None) -> str:
    """Load sale lines into the stored sales table, replacing the years they hold.

    Other years stay as they were. Nothing is written when a value does not
    fit its type. Lines are rebalanced before the write on (year, one of 32
    shares), so that a year which came in one gzip file is written by several
    tasks. Adaptive execution joins small shares and splits large ones, so files
    have about the advisory partition size. ``files_per_year`` sets the number
    of shares and shuffles on them without rebalancing.
    """
    typed = typed_sales(lines)
    typed = typed.withColumn("_share", F.pmod(F.xxhash64("id_mutation", "numero_disposition"), F.lit(files_per_year or 32)))
    dealt = typed.repartition("annee", "_share") if files_per_year else typed.hint("rebalance", "annee", "_share")
    replace_shared_partitions(dealt.drop("_share"), warehouse.sales, "annee")
    return warehouse.sales


def build_commune_market(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, year: int = 2024) -> str:
    """Compute the year's market per municipality and upsert it into the market table.

    Matched municipalities get every measure replaced, others keep their
    rows, nothing is deleted; a NULL municipality aborts before writing.
    """
    return upsert(spark, warehouse.market(year), commune_market(filter_year(sales, year), year), ["insee_commune"])


def gating_checks(year: int = 2024) -> list[Check]:
    """The six gating checks, in suite order, on the sales and market tables."""
    prefix = f"communes_market_{year}"
    return [
        check_non_empty("dvf_full_raw_exists", SALES_TABLE),
        check_non_empty(f"{prefix}_exists", MARKET_TABLE),
        check_not_null(f"{prefix}_not_nulls", MARKET_TABLE, "insee_commune"),
        check_ranges("prix_m2_range", MARKET_TABLE, ["prix_m2_moyen"], 330, 20_000),
        check_ranges("surface_moy_range", MARKET_TABLE, ["surface_moy_m2"], 10, 500),
        check_ranges("props_range", MARKET_TABLE, ["prop_maison", "prop_appart"], 0, 100),
    ]


def inline_checks(year: int = 2024) -> list[Check]:
    """The three logged, never gating, checks of the request job (details NULL)."""
    return [
        check_non_empty("dvf_full_raw_exists", SALES_TABLE, log_details=False),
        check_non_empty(f"communes_market_{year}_exists", MARKET_TABLE, log_details=False),
        check_raw_outliers("prix_m2_range", SALES_OF_YEAR, year),
    ]


def log_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check], warehouse: Warehouse, now: dt.datetime
) -> DataFrame:
    """Evaluate every check (no early exit), append the results to the log and
    return the rows as stored."""
    first = next_log_id(warehouse.read_check_log(spark))
    append_rows(evaluate_checks(tables, checks, now, first), warehouse.check_log)
    last = first + len(checks) - 1
    return warehouse.read_check_log(spark).where(F.col("id").between(first, last))


def run_gating_checks(
    spark: SparkSession,
    sales: DataFrame,
    market: DataFrame,
    warehouse: Warehouse,
    now: dt.datetime,
    year: int = 2024,
    gate: bool = True,
) -> DataFrame:
    """Log the six gating checks; with ``gate``, then raise on any FAIL."""
    logged = log_checks(spark, check_tables(sales, market, year), gating_checks(year), warehouse, now)
    if gate:
        quality_gate(logged)
    return logged


def refresh_market(
    spark: SparkSession, lines: DataFrame, warehouse: Warehouse, year: int = 2024, now: dt.datetime | None = None
) -> str:
    """Daily refresh: load sales, rebuild the year's market, run and log the
    six checks, then fail if any failed. Returns the market table's path.

    The market table keeps what the upsert wrote even when the gate fails.
    """
    now = now or utc_now()
    ingest_sales(lines, warehouse)
    stored = warehouse.read_sales(spark)
    market_path = build_commune_market(spark, stored, warehouse, year)
    run_gating_checks(spark, stored, spark.read.parquet(market_path), warehouse, now, year)
    return market_path


def import_indicators(spark: SparkSession, staging: DataFrame, warehouse: Warehouse) -> str:
    """Clean, type and upsert the published indicators on (municipality, year).

    Fails and writes nothing on an unparsable kept value or a repeated key.
    """
    return upsert(spark, warehouse.market_yearly, normalize_indicators(staging), YEARLY_KEYS)


def import_indicator_releases(spark: SparkSession, releases: DataFrame, warehouse: Warehouse) -> str:
    """Import deliveries of the published indicators: keep the history of every figure and the newest ones.

    The history of all versions is stored first, then the yearly table is
    brought to the current ones, so a run stopped in between is completed by
    the next. Releases can come one by one or together, in order of their
    dates, and again. Nothing is written when a kept value doesn't parse.
    Returns the path of the new history.
    """
    observed = latest_lines(releases)
    known = read_versioned(spark, warehouse.indicator_history)
    if known is not None:
        # what was known when a version began; a release that comes again says the same
        earlier = known.select(F.col("valid_from").alias("released_on"), *YEARLY_KEYS, *MEASURES)
        observed = observed.unionByName(earlier.join(observed, ["released_on", *YEARLY_KEYS], "left_anti"))
    history = replace_table(indicator_history(observed), warehouse.indicator_history)
    current = spark.read.parquet(history).where(F.col("valid_to").isNull()).select(*YEARLY_KEYS, *MEASURES)
    upsert(spark, warehouse.market_yearly, current, YEARLY_KEYS)
    return history


def process_requests(
    spark: SparkSession,
    batch: DataFrame,
    warehouse: Warehouse,
    sales: DataFrame,
    market: DataFrame,
    now: dt.datetime | None = None,
    year: int = 2024,
) -> DataFrame:
    """Bucket a batch of requests, append the ones not stored yet, log three
    checks without gating and stamp the refresh marker. Returns the logged checks."""
    now = now or utc_now()
    store_requests(batch, warehouse, now)
    logged = log_checks(spark, check_tables(sales, market, year), inline_checks(year), warehouse, now)
    mark_refresh(spark, warehouse, now)
    return logged


def store_requests(batch: DataFrame, warehouse: Warehouse, now: dt.datetime) -> None:
    """Bucket a batch of requests and append the ones not stored yet."""
    append_new_ids(stored_requests(distinct_requests(batch), now), batch, warehouse.requests)


def append_new_ids(rows: DataFrame, batch: DataFrame, path: str) -> None:
    """Append the rows whose ``id`` the table at ``path`` does not hold yet.

    ``rows`` has each id once and is made from the requests of ``batch``. The
    table itself is the memory of the ids, so a batch can be written again
    after a stop, and batch jobs and streams can add to the same table.
    """
    spark = rows.sparkSession
    stored = read_shared(spark, path, rows.select("id").schema)
    if stored is not None:
        rows = rows.join(stored_ids_in_range(stored, batch), "id", "left_anti")
    append_shared(rows, path)


def stored_ids_in_range(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored request ids that could repeat an id of ``batch``: those between its smallest and largest.

    The range is one aggregate over the batch (no shuffle), and as a bare
    filter on ``id`` it reaches the Parquet scan, whose statistics skip the
    row groups of older requests, so a daily batch no longer reads every
    stored id. Exact: an id outside the range cannot match.
    """
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    if low is None:
        return stored.select("id").limit(0)
    return stored.select("id").where(F.col("id").between(low, high))


def value_requests(
    spark: SparkSession, warehouse: Warehouse, year: int = 2024, min_sales: int = 5, tolerance: float = 0.10
) -> str:
    """Value every stored request and replace the year's valuation table.

    Price references, in order: the request's segment among the year's
    stored sales, the stored market table of the year, the latest published
    price of the yearly table; the report also classes the asking price.
    Segment and municipality prices come from one aggregate of the year's
    sales partition. Returns the path of the new version.
    """
    requests = warehouse.read_requests(spark)
    if requests is None:
        raise ValueError("no stored requests; run process_requests first")
    market = warehouse.read_market(spark, year)
    if market is None:
        raise ValueError(f"no market table for {year}; run refresh_market first")
    yearly = warehouse.read_market_yearly(spark)
    if yearly is None:
        yearly = spark.createDataFrame([], "insee_commune string, annee int, prix_m2_moyen double")
    segments = finish_segments(segment_partials(filter_year(warehouse.read_sales(spark), year), year))
    submitted = requests.select(
        F.col("id").alias("request_id"), *[c for c in SUBMITTED_REQUEST_COLUMNS if c != "request_id"]
    )
    report = valuation_report(submitted, segments, market, yearly, year, min_sales, tolerance)
    return replace_table(report, warehouse.valuations(year))


def record_freshness(
    spark: SparkSession, warehouse: Warehouse, now: dt.datetime | None = None, results: DataFrame | None = None
) -> str:
    """Replace the freshness report of the warehouse's sales, requests and check log.

    The status is ``error`` when ``results`` (check rows of this run) hold a
    FAIL. Returns the path of the new report version.
    """
    now = now or utc_now()
    tables = {
        "sales": (warehouse.read_sales(spark), F.col("date_mutation")),
        "check_log": (warehouse.read_check_log(spark), F.col("ts")),
    }
    stored = warehouse.read_requests(spark)
    if stored is not None:
        tables["requests"] = (stored, F.col("created_at"))
    return replace_table(refresh_report(tables, now, results), warehouse.refresh_status)


def mark_refresh(spark: SparkSession, warehouse: Warehouse, now: dt.datetime, status: str = "ok") -> str:
    """Replace the single refresh marker row (id 1) with the time, read as UTC if it has no zone, and a status."""
    marker = spark.range(1).select(
        F.lit(1).alias("id"), utc_instant(now).alias("last_refreshed"), F.lit(status).alias("status")
    )
    return replace_table(marker, warehouse.refresh_marker)


def daily_production(
    spark: SparkSession,
    lines: DataFrame,
    staging: DataFrame,
    batch: DataFrame,
    warehouse: Warehouse,
    year: int = 2024,
    now: dt.datetime | None = None,
) -> str:
    """The whole day: market refresh, indicator import, requests, valuations, then the refresh marker.

    Each stage starts after the one before it has succeeded. The valuation
    table is replaced in one step at the end, so after a failure or a stop at
    any stage the valuations of the last good day are still in force. A
    failure sets the marker's status to ``error``, keeps the time of the last
    good day and is raised again. Every stage can be repeated, so a rerun on
    the same deliveries leaves the same tables. Returns the path of the new valuations.
    """
    now = now or utc_now()
    try:
        market = refresh_market(spark, lines, warehouse, year, now)
        import_indicators(spark, staging, warehouse)
        store_requests(batch, warehouse, now)
        tables = check_tables(warehouse.read_sales(spark), spark.read.parquet(market), year)
        log_checks(spark, tables, inline_checks(year), warehouse, now)
        valuations = value_requests(spark, warehouse, year)
    except BaseException:
        mark_failure(spark, warehouse)
        raise
    mark_refresh(spark, warehouse, now)
    return valuations


def mark_failure(spark: SparkSession, warehouse: Warehouse) -> str:
    """Set the refresh marker to ``error``; its time stays that of the last success (NULL before the first)."""
    marker = read_versioned(spark, warehouse.refresh_marker)
    if marker is None:
        marker = spark.range(1).select(F.lit(1).alias("id"), F.lit(None).cast("timestamp").alias("last_refreshed"))
    return replace_table(marker.withColumn("status", F.lit("error")), warehouse.refresh_marker)


def retain_recent_requests(spark: SparkSession, warehouse: Warehouse, as_of: dt.datetime, days: int = 30) -> int:
    """Reduce the stored request table to the requests created in the last ``days`` days before ``as_of``.

    Only the parts that hold older requests are written again, without them,
    and one commit puts the new parts in their place. So a stop leaves the
    full or the reduced table, and requests that other jobs add meanwhile
    stay. Returns the number of parts replaced, 0 when nothing was old.
    """
    state = current_state(spark, warehouse.requests)
    if state is None:
        return 0
    stored = read_parts(spark, warehouse.requests, state.parts, STORED_REQUEST_SCHEMA)
    old = F.col("created_at") < wall_clock(as_of - dt.timedelta(days=days))
    # one name per part that has to be written again
    aged = tuple(f"part={row.part}" for row in stored.where(old).select("part").distinct().collect())
    if not aged:
        return 0
    kept = read_parts(spark, warehouse.requests, aged, STORED_REQUEST_SCHEMA).where(~old).drop("part")
    if not swap_parts(spark, warehouse.requests, aged, write_part(kept, warehouse.requests)):
        return retain_recent_requests(spark, warehouse, as_of, days)  # another job has rewritten them; look again
    return len(aged)


def learn_sale_prices(spark: SparkSession, sales: DataFrame, warehouse: Warehouse, year: int = 2024) -> PriceModel:
    """Learn sale prices from the sales before ``year``, store the model, then make it the current one."""
    folder = f"{warehouse.price_model(year)}/models/{uuid.uuid4().hex}"
    model = learn_prices(sales, year, folder)
    replace_table(spark.range(1).select(F.lit(folder).alias("folder")), warehouse.price_model(year))
    return model


def price_requests(spark: SparkSession, requests: DataFrame, warehouse: Warehouse, year: int = 2024) -> str:
    """Value each request that has an area with the stored price model, one row per request id; returns the table's path."""
    current = read_versioned(spark, warehouse.price_model(year))
    if current is None:
        raise ValueError(f"no price model for {year}; run learn_sale_prices first")
    area = F.col("surface_habitable")
    homes = distinct_requests(requests).where((area > 0) & ~F.isnan(area))
    is_house = F.coalesce(F.col("property_type_code") == "HSE", F.lit(False))
    features = home_features(F.col("insee_commune"), is_house, area, F.col("rooms"))
    priced = load_model(spark, current.first().folder).predict(homes.select(F.col("request_id").alias("id"), *features))
    return replace_table(priced.select("id", "predicted_price"), warehouse.request_prices(year))


def purge_old_requests(requests: DataFrame, as_of: dt.datetime, days: int, target: str) -> str:
    """Write the requests to keep (see :func:`purge_older_than`) to the new folder ``target``.

    The input is left untouched; ``target`` must not exist yet.
    """
    purge_older_than(requests, as_of, days).write.mode("errorifexists").parquet(target)
    return target
