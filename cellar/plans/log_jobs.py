"""Jobs over the attempt history of batch jobs and the heartbeats of worker nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import attempts as A
from cellar.session import read_table, scratch_dir

# Dead-node timeout: ten 3-second beats plus two 5-minute checks.
DEAD_NODE_TIMEOUT_S = 630
LOG_END = "2026-11-09 00:00:00"


def task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_attempts")


def job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task and job success status from the attempt history.

    Attempts with a malformed id are set aside as a table below the shared
    scratch folder.
    """
    parsed = A.parse_attempts(task_attempts(spark, data_dir))
    parsed.rejected.write.parquet(scratch_dir(spark, "job_status") + "/rejected")
    return A.job_status_from_tasks(A.task_status(parsed.good))


def failing_nodes(spark: SparkSession, data_dir: str, limit: int = 4) -> DataFrame:
    """Nodes with more than four failed attempts within one job."""
    return A.failing_nodes(task_attempts(spark, data_dir), limit)


def find_stragglers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Attempts slower than twice the median of their job and task type."""
    return A.find_stragglers(task_attempts(spark, data_dir), factor)


def approx_attempt_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per task type."""
    return A.duration_quantiles(task_attempts(spark, data_dir))


def nest_job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested document per job with its tasks and attempts."""
    return A.nest_jobs(task_attempts(spark, data_dir))


def task_retry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tasks of each job and task type needed retries, and how many attempts they took."""
    return A.task_retry_profile(task_attempts(spark, data_dir))


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of each node at least as long as the dead-node timeout."""
    return A.heartbeat_gaps(read_table(spark, data_dir, "node_beats"), DEAD_NODE_TIMEOUT_S, LOG_END)


_ID = r"'^attempt_([0-9]+)_([0-9]+)_([mr])_([0-9]+)_([0-9]+)$'"

PARSED_ATTEMPTS_SQL = f"""
SELECT DISTINCT *,
  'job_' || regexp_extract(attempt_id, {_ID}, 1) || '_' || regexp_extract(attempt_id, {_ID}, 2) AS job_id,
  'task_' || regexp_extract(attempt_id, {_ID}, 1) || '_' || regexp_extract(attempt_id, {_ID}, 2) || '_'
    || regexp_extract(attempt_id, {_ID}, 3) || '_' || regexp_extract(attempt_id, {_ID}, 4) AS task_id,
  regexp_extract(attempt_id, {_ID}, 3) AS task_type
FROM task_attempts WHERE regexp_matches(attempt_id, {_ID})
"""

JOB_STATUS_SQL = f"""
WITH a AS ({PARSED_ATTEMPTS_SQL}),
t AS (SELECT job_id, task_id,
        CASE WHEN bool_or(status = 'SUCCEEDED') THEN 'SUCCEEDED'
             WHEN bool_or(status = 'RUNNING') THEN 'RUNNING' ELSE 'FAILED' END AS status
      FROM a GROUP BY job_id, task_id),
j AS (SELECT job_id, count(*) AS tasks, count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
        count(*) FILTER (WHERE status = 'RUNNING') AS running,
        count(*) FILTER (WHERE status = 'FAILED') AS failed FROM t GROUP BY job_id)
SELECT *, CASE WHEN succeeded = tasks THEN 'SUCCEEDED' WHEN failed > 0 THEN 'FAILED' ELSE 'RUNNING' END AS status
FROM j
"""

FAILING_NODES_SQL = f"""
WITH a AS ({PARSED_ATTEMPTS_SQL})
SELECT job_id, node, count(DISTINCT attempt_id) AS failures FROM a
WHERE node IS NOT NULL AND status = 'FAILED' GROUP BY job_id, node HAVING count(DISTINCT attempt_id) > 4
"""

FIND_STRAGGLERS_SQL = f"""
WITH a AS ({PARSED_ATTEMPTS_SQL}),
d AS (SELECT DISTINCT attempt_id, job_id, task_type,
        (epoch_us(finished) - epoch_us(started)) / 1000000.0 AS duration_s
      FROM a WHERE status = 'SUCCEEDED' AND finished IS NOT NULL AND finished >= started),
m AS (SELECT job_id, task_type, median(duration_s) AS median_s FROM d GROUP BY job_id, task_type)
SELECT attempt_id, job_id, task_type, duration_s, median_s FROM d JOIN m USING (job_id, task_type)
WHERE duration_s > 2 * median_s
"""

HEARTBEAT_GAPS_SQL = """
WITH b AS (SELECT DISTINCT node, ts FROM node_beats),
n AS (SELECT node, ts, lead(ts) OVER (PARTITION BY node ORDER BY ts) AS nxt FROM b)
SELECT node, ts AS gap_start, nxt AS gap_end,
       (epoch_us(coalesce(nxt, TIMESTAMPTZ '2026-11-09 00:00:00+00')) - epoch_us(ts)) / 1000000.0 AS seconds
FROM n
WHERE (nxt IS NOT NULL AND epoch_us(nxt) - epoch_us(ts) >= 630000000)
   OR (nxt IS NULL AND epoch_us(TIMESTAMPTZ '2026-11-09 00:00:00+00') - epoch_us(ts) >= 630000000)
"""

TASK_RETRY_PROFILE_SQL = f"""
WITH a AS ({PARSED_ATTEMPTS_SQL}),
t AS (SELECT job_id, task_type, task_id, count(DISTINCT attempt_id) AS n FROM a GROUP BY job_id, task_type, task_id)
SELECT job_id, task_type, count(*) AS tasks, sum(n) AS attempts, count(*) FILTER (WHERE n > 1) AS retried_tasks,
       max(n) AS max_attempts, (count(*) FILTER (WHERE n > 1)) / count(*) AS retry_share
FROM t GROUP BY job_id, task_type
"""


def map_data_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many map attempts of each job ran near their input, and the bytes moved for the others."""
    return A.map_data_locality(task_attempts(spark, data_dir), read_table(spark, data_dir, "map_inputs"),
                               read_table(spark, data_dir, "block_reports"))


MAP_DATA_LOCALITY_SQL = f"""
WITH a AS (SELECT DISTINCT attempt_id, job_id, node, input_bytes FROM ({PARSED_ATTEMPTS_SQL}) WHERE task_type = 'm'),
r AS (SELECT node, rack FROM block_reports GROUP BY node, rack
      QUALIFY row_number() OVER (PARTITION BY node ORDER BY count(*) DESC, rack) = 1),
k AS (SELECT a.*, CASE
        WHEN a.node IS NULL OR NOT EXISTS (SELECT 1 FROM block_reports b WHERE b.block_id = i.block_id) THEN 'unknown'
        WHEN EXISTS (SELECT 1 FROM block_reports b WHERE b.block_id = i.block_id AND b.node = a.node) THEN 'node_local'
        WHEN EXISTS (SELECT 1 FROM block_reports b JOIN r ON r.node = b.node JOIN r o ON o.rack = r.rack
                     WHERE b.block_id = i.block_id AND o.node = a.node) THEN 'rack_local'
        ELSE 'remote' END AS kind
      FROM a LEFT JOIN map_inputs i ON i.attempt_id = a.attempt_id)
SELECT job_id, count(*) AS attempts, count(*) FILTER (WHERE kind = 'node_local') AS node_local,
       count(*) FILTER (WHERE kind = 'rack_local') AS rack_local, count(*) FILTER (WHERE kind = 'remote') AS remote,
       count(*) FILTER (WHERE kind = 'unknown') AS unknown,
       CAST(coalesce(sum(input_bytes) FILTER (WHERE kind IN ('rack_local', 'remote')), 0) AS BIGINT) AS moved_bytes
FROM k GROUP BY job_id
"""


def slot_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map and reduce slots in use per hour, on average and at the peak."""
    return A.slot_usage_by_hour(task_attempts(spark, data_dir), LOG_END)


SLOT_USAGE_BY_HOUR_SQL = f"""
WITH a AS (SELECT DISTINCT attempt_id, task_type, epoch_us(started) AS s,
             epoch_us(coalesce(finished, TIMESTAMPTZ '2026-11-09 00:00:00+00')) AS e FROM ({PARSED_ATTEMPTS_SQL})),
p AS (SELECT task_type, h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
      FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM a WHERE e > s)),
c AS (SELECT task_type, h, t, sum(d) AS d
      FROM (SELECT task_type, h, s AS t, 1 AS d FROM p UNION ALL SELECT task_type, h, e, -1 FROM p) GROUP BY ALL),
l AS (SELECT task_type, h, sum(d) OVER (PARTITION BY task_type, h ORDER BY t) AS n FROM c),
m AS (SELECT task_type, h, CAST(max(n) AS BIGINT) AS peak_slots FROM l GROUP BY ALL),
g AS (SELECT task_type, h, count(*) AS attempts, sum(e - s) / 3600000000 AS mean_slots FROM p GROUP BY ALL)
SELECT task_type, to_timestamp(h * 3600) AS hour, attempts, mean_slots, peak_slots FROM g JOIN m USING (task_type, h)
"""
