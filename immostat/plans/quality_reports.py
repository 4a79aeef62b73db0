"""Check-log reports, table volumes and freshness, each a function of (spark, source root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators import monitoring as MON
from immostat.operators import quality as Q
from immostat.plans.jobs import utc_now
from immostat.session import new_run_folder
from immostat.sources.store import replace_table
from immostat.sources.tables import (
    CHECK_LOG,
    INDICATOR_STAGING,
    REQUESTS,
    SALES,
    read_check_log,
    read_indicator_staging,
    read_requests,
    read_sales,
)

FAILED_CHECKS_SQL = """
SELECT id, check_name, observed, threshold, details, ts FROM check_log WHERE status = 'FAIL'"""


def failed_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every FAIL row of the check log."""
    return Q.failed_checks(read_check_log(spark, root))


LATEST_CHECK_RESULTS_SQL = """
SELECT * FROM check_log ORDER BY id DESC LIMIT 10"""


def latest_check_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent check results."""
    return Q.latest_check_results(read_check_log(spark, root), 10)


CHECK_HISTORY_SUMMARY_SQL = """
SELECT check_name, CASE WHEN details IS NOT NULL THEN 'gate' ELSE 'inline' END AS suite,
       count(*) AS runs, count(*) FILTER (WHERE status = 'FAIL') AS failures,
       (count(*) FILTER (WHERE status = 'FAIL'))::DOUBLE / count(*) AS fail_rate,
       max(ts) AS last_ts, max_by(status, id) AS last_status
FROM check_log GROUP BY 1, 2"""


def check_history_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per check and suite: runs, failures, failure rate and latest outcome."""
    return Q.check_history_summary(read_check_log(spark, root))


CHECK_FAILURE_STREAKS_SQL = """
WITH r AS (SELECT *, CASE WHEN details IS NOT NULL THEN 'gate' ELSE 'inline' END AS suite FROM check_log),
p AS (SELECT check_name, suite, max(id) AS last_pass_id FROM r WHERE status = 'PASS' GROUP BY 1, 2)
SELECT r.check_name, r.suite,
       count(*) FILTER (WHERE r.status = 'FAIL' AND (p.last_pass_id IS NULL OR r.id > p.last_pass_id)) AS current_streak,
       max(p.last_pass_id) AS last_pass_id, max(r.id) AS last_id, max_by(r.status, r.id) AS last_status
FROM r LEFT JOIN p ON r.check_name IS NOT DISTINCT FROM p.check_name AND r.suite = p.suite
GROUP BY 1, 2"""


def check_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per check and suite, the current run of consecutive failures."""
    return Q.check_failure_streaks(read_check_log(spark, root))


TABLE_VOLUMES_SQL = """
SELECT 'mutations' AS table_name, count(*) AS row_count FROM mutations
UNION ALL SELECT 'indicator_staging', count(*) FROM indicator_staging
UNION ALL SELECT 'estimation_requests', count(*) FROM estimation_requests
UNION ALL SELECT 'check_log', count(*) FROM check_log"""


def table_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each source table."""
    return MON.table_volumes(
        {
            SALES: read_sales(spark, root),
            INDICATOR_STAGING: read_indicator_staging(spark, root),
            REQUESTS: read_requests(spark, root),
            CHECK_LOG: read_check_log(spark, root),
        }
    )


def refresh_status(spark: SparkSession, root: str) -> DataFrame:
    """Freshness report of the sales, requests and check log, stored as the new report."""
    now = utc_now()
    report = MON.refresh_report(
        {
            SALES: (read_sales(spark, root), F.col("date_mutation")),
            REQUESTS: (read_requests(spark, root), F.col("created_at")),
            CHECK_LOG: (read_check_log(spark, root), F.col("ts")),
        },
        now,
    )
    path = replace_table(report, f"{new_run_folder(spark, 'refresh-status')}/refresh_status")
    return spark.read.parquet(path)
