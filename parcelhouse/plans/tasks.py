"""Scheduler health jobs over the task-run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.operators import reports
from parcelhouse.session import configure
from parcelhouse.sources.tables import read_input


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_input(spark, base_dir, "task_runs")


def task_durations(spark: SparkSession, base_dir: str, dag_id: str = "warehouse_hourly") -> DataFrame:
    """Durations of one job's task tries, in execution order, all history."""
    return reports.task_durations(_runs(spark, base_dir), dag_id)


TASK_DURATIONS_SQL = """
SELECT execution_date AT TIME ZONE 'UTC' AS execution_date, task_id, try_number, state,
       (epoch_us(end_date) - epoch_us(start_date)) / 1000000.0 AS duration_seconds
FROM task_runs WHERE dag_id = 'warehouse_hourly'
ORDER BY execution_date, task_id, try_number
"""


def dag_run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per scheduled run: wall time from first start to last end and final success."""
    return reports.dag_run_durations(_runs(spark, base_dir))


DAG_RUN_DURATIONS_SQL = """
WITH last AS (
  SELECT dag_id, run_id, task_id, arg_max(state, try_number) AS state
  FROM task_runs GROUP BY 1, 2, 3)
SELECT r.dag_id, r.run_id, min(execution_date) AT TIME ZONE 'UTC' AS execution_date,
       count(DISTINCT r.task_id) AS task_count,
       min(start_date) AT TIME ZONE 'UTC' AS first_start,
       max(end_date) AT TIME ZONE 'UTC' AS last_end,
       CASE WHEN bool_or(end_date IS NULL) THEN NULL
            ELSE (epoch_us(max(end_date)) - epoch_us(min(start_date))) / 1000000.0 END
         AS duration_seconds,
       (SELECT bool_and(l.state = 'success') FROM last l
        WHERE l.dag_id = r.dag_id AND l.run_id = r.run_id) AS succeeded
FROM task_runs r GROUP BY 1, 2
"""


def task_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and day: task tries, failed tries and the failed share."""
    return reports.task_failure_rate(_runs(spark, base_dir))


TASK_FAILURE_RATE_SQL = """
SELECT dag_id, CAST(execution_date AT TIME ZONE 'UTC' AS DATE) AS date, count(*) AS tries,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) AS failed_tries,
       count(*) FILTER (WHERE state IN ('failed', 'upstream_failed')) / count(*) AS failure_share
FROM task_runs GROUP BY 1, 2
"""
