"""Data-quality checks, their log, the gate, and constraint and domain audits.

A :class:`Check` is a name, a table, an aggregate ``Column``, a comparison
and a threshold. All checks of one table are evaluated by a single ``agg``,
so a suite reads each table once whatever the number of checks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.buckets import BUILT_PERIODS, ENERGY_BUCKETS, ROOMS_BUCKETS, SURFACE_BUCKETS
from immostat.functions.predicates import in_year, unit_price_outlier
from immostat.functions.property_type import PROPERTY_TYPE_CODES
from immostat.functions.time import utc_instant
from immostat.operators.requests import request_buckets

PASS, FAIL = "PASS", "FAIL"


@dataclass(frozen=True)
class Check:
    """One check: ``measure`` is an aggregate over ``table``.

    ``cmp='gt'`` passes when the observed value exceeds ``threshold``; any
    other comparison passes on equality. With ``log_details`` the comparison
    is logged as JSON in ``details``, else ``details`` is NULL.
    """

    name: str
    table: str
    measure: Column
    threshold: float = 0.0
    cmp: str = "eq"
    log_details: bool = True


def check_non_empty(name: str, table: str, log_details: bool = True) -> Check:
    """Passes when the table has at least one row."""
    return Check(name, table, F.count(F.lit(1)), 0.0, "gt", log_details)


def check_not_null(name: str, table: str, column: str) -> Check:
    """Passes when no row has a NULL in ``column``."""
    return Check(name, table, F.count_if(F.col(column).isNull()))


def check_ranges(name: str, table: str, columns: list[str], lo: float, hi: float) -> Check:
    """Passes when every row has all ``columns`` within [lo, hi]; a NULL is a
    violation, and a row out of range in several columns counts once."""
    ok = reduce(lambda a, b: a & b, [F.col(c).between(lo, hi) for c in columns])
    return Check(name, table, F.count_if(~F.coalesce(ok, F.lit(False))))


def check_raw_outliers(
    name: str, table: str, year: int = 2024, lo: float = 330, hi: float = 15_000, log_details: bool = False
) -> Check:
    """Passes when no sale line of ``year``, of any type, has a defined price
    per m² outside [lo, hi]; a NULL ratio is not a violation."""
    return Check(name, table, F.count_if(in_year("date_mutation", year) & unit_price_outlier(lo, hi)), 0.0, "eq", log_details)


def evaluate_checks(tables: dict[str, DataFrame], checks: list[Check], now: dt.datetime, first_id: int) -> DataFrame:
    """Check results in suite order, without an action: one aggregate per table.

    ``id`` is ``first_id`` plus the check's position; ``ts`` is ``now``.
    """
    parts = []
    # one aggregate per table the suite reads; tables it does not use are not touched
    for table in dict.fromkeys(c.table for c in checks):
        mine = [(i, c) for i, c in enumerate(checks) if c.table == table]
        observed = tables[table].agg(*[c.measure.cast("double").alias(f"_m{i}") for i, c in mine])
        rows = F.array(
            *[
                F.struct(
                    F.lit(first_id + i).cast("long").alias("id"),
                    F.lit(c.name).alias("check_name"),
                    F.col(f"_m{i}").alias("observed"),
                    F.lit(float(c.threshold)).alias("threshold"),
                    F.lit(c.cmp).alias("cmp"),
                    F.lit(c.log_details).alias("log_details"),
                )
                for i, c in mine
            ]
        )
        parts.append(observed.select(F.inline(rows)))
    results = reduce(lambda a, b: a.unionByName(b), parts)
    passed = F.when(F.col("cmp") == "gt", F.col("observed") > F.col("threshold")).otherwise(
        F.col("observed") == F.col("threshold")
    )
    return results.select(
        "id",
        "check_name",
        F.when(F.coalesce(passed, F.lit(False)), PASS).otherwise(FAIL).alias("status"),
        "observed",
        "threshold",
        # the comparison as the log has always stored it: {"cmp": "gt"}, with a space
        F.when(F.col("log_details"), F.format_string('{"cmp": "%s"}', F.col("cmp"))).alias("details"),
        utc_instant(now).alias("ts"),
    )


def next_log_id(log: DataFrame | None) -> int:
    """The id after the log's current maximum (1 for an empty or absent log)."""
    if log is None:
        return 1
    top = log.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


class QualityGateFailed(RuntimeError):
    """One or more gating checks failed; the results are already logged."""

    def __init__(self, failures: list[tuple[str, float, float]]):
        self.failures = failures
        lines = [f"{name}: {observed} vs {threshold}" for name, observed, threshold in failures]
        super().__init__("quality checks failed:\n" + "\n".join(lines))


def quality_gate(logged: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` listing every FAIL of the logged results, in suite order."""
    failed = logged.where(F.col("status") == FAIL).orderBy("id").select("check_name", "observed", "threshold").collect()
    if failed:
        raise QualityGateFailed([(r["check_name"], r["observed"], r["threshold"]) for r in failed])


def failed_checks(log: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """FAIL rows of the log, optionally from ``since`` on."""
    cond = F.col("status") == FAIL
    if since is not None:
        cond = cond & (F.col("ts") >= utc_instant(since))
    return log.where(cond).select("id", "check_name", "observed", "threshold", "details", "ts")


def latest_check_results(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest id (a top-k, planned without a full sort)."""
    return log.orderBy(F.desc("id")).limit(k)


def check_history_summary(log: DataFrame) -> DataFrame:
    """Per (check, suite): runs, failures, failure rate, last time and last status.

    The suite tells apart the two checks sharing a name: ``gate`` rows log
    their comparison in ``details``, ``inline`` rows leave it NULL.
    """
    suite = F.when(F.col("details").isNotNull(), "gate").otherwise("inline")
    return (
        log.withColumn("suite", suite)
        .groupBy("check_name", "suite")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == FAIL).alias("failures"),
            F.max("ts").alias("last_ts"),
            F.max_by("status", "id").alias("last_status"),
        )
        .select(
            "check_name",
            "suite",
            "runs",
            "failures",
            (F.col("failures").cast("double") / F.col("runs")).alias("fail_rate"),
            "last_ts",
            "last_status",
        )
    )


def _rows(table_name: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, rule, violations) rows."""
    stack = F.inline(
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"`{rule}`").cast("long").alias("violations")) for rule in rules])
    )
    return counts.select(F.lit(table_name).alias("table_name"), stack)


def constraint_violations(
    df: DataFrame, table_name: str, keys: list[str], not_null: list[str]
) -> DataFrame:
    """Primary-key and NOT NULL audit of a whole table.

    ``duplicate_key`` counts key values held by more than one row;
    ``not_null:<col>`` counts rows with a NULL there. Every rule gets a row,
    0 included. The key count aggregates per key first (map-side combined),
    then once more; NULL counts ride on the same aggregate.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in not_null]
    )
    counts = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_key"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"not_null:{c}") for c in not_null],
    )
    return _rows(table_name, counts, ["duplicate_key", *[f"not_null:{c}" for c in not_null]])


# Energy and emissions labels, one upper-case letter.
LABELS = ("A", "B", "C", "D", "E", "F", "G")


def domain_violations(requests: DataFrame) -> DataFrame:
    """Per column, request values outside the project's code lists and ranges.

    NULL is never a violation; values compare exactly. One aggregate.
    """

    def outside(c: Column, allowed: tuple) -> Column:
        return F.count_if(c.isNotNull() & ~c.isin(*allowed))

    b = requests.select("*", *request_buckets(keep_null=True))
    counts = b.agg(
        outside(F.col("property_type_code"), PROPERTY_TYPE_CODES).alias("property_type_code"),
        outside(F.col("energy_label_code"), LABELS).alias("energy_label_code"),
        outside(F.col("ges_label_code"), LABELS).alias("ges_label_code"),
        F.count_if(F.col("condition_score").isNotNull() & ~F.col("condition_score").between(1, 5)).alias("condition_score"),
        outside(F.col("surface_bucket"), SURFACE_BUCKETS).alias("surface_bucket"),
        outside(F.col("rooms_bucket"), ROOMS_BUCKETS).alias("rooms_bucket"),
        outside(F.col("built_period"), BUILT_PERIODS).alias("built_period"),
        outside(F.col("energy_bucket"), ENERGY_BUCKETS).alias("energy_bucket"),
    )
    names = [
        "property_type_code",
        "energy_label_code",
        "ges_label_code",
        "condition_score",
        "surface_bucket",
        "rooms_bucket",
        "built_period",
        "energy_bucket",
    ]
    stack = F.inline(
        F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("long").alias("violations")) for n in names])
    )
    return counts.select(stack)


def check_failure_streaks(log: DataFrame) -> DataFrame:
    """Per (check, suite): the current run of consecutive FAIL results.

    ``current_streak`` counts the FAIL rows after the group's last PASS (all
    of them when it never passed), the signal an alert would fire on. Two
    aggregates and a join on the small per-check result, so no task holds a
    whole check's history.
    """
    suite = F.when(F.col("details").isNotNull(), "gate").otherwise("inline")
    rows = log.withColumn("suite", suite)
    last_pass = (
        rows.where(F.col("status") == PASS)
        .groupBy("check_name", "suite")
        .agg(F.max("id").alias("last_pass_id"))
        .withColumnsRenamed({"check_name": "_name", "suite": "_suite"})
    )
    cond = rows["check_name"].eqNullSafe(last_pass["_name"]) & (rows["suite"] == last_pass["_suite"])
    after_pass = F.col("last_pass_id").isNull() | (F.col("id") > F.col("last_pass_id"))
    return (
        rows.join(last_pass, cond, "left")
        .groupBy("check_name", "suite")
        .agg(
            F.count_if((F.col("status") == FAIL) & after_pass).alias("current_streak"),
            F.max("last_pass_id").alias("last_pass_id"),
            F.max("id").alias("last_id"),
            F.max_by("status", "id").alias("last_status"),
        )
    )
