"""Reference SQL (DuckDB dialect) for the run-log reports."""

STAGE_TIMING_SUMMARY_SQL = """
WITH ok AS (SELECT DISTINCT * FROM run_stages WHERE status = 'success' AND duration_seconds IS NOT NULL),
per_stage AS (
  SELECT harness, stage_name, CAST(count(DISTINCT run_id) AS BIGINT) AS runs, avg(duration_seconds) AS mean_seconds,
         min(duration_seconds) AS min_seconds, max(duration_seconds) AS max_seconds
  FROM ok GROUP BY harness, stage_name
)
SELECT p.*, sum(mean_seconds) OVER (PARTITION BY harness) AS total_mean_seconds FROM per_stage p"""

COMPARE_RUNS_SQL = """
WITH good AS (
  SELECT run_id, min(input_file) AS input_file FROM run_stages GROUP BY run_id
  HAVING count(*) FILTER (WHERE status = 'failed') = 0
),
m AS (SELECT DISTINCT run_id, metric, value FROM run_metrics)
SELECT g.input_file, m.metric, CAST(count(*) AS BIGINT) AS runs, CAST(count(DISTINCT m.value) AS BIGINT) AS distinct_values,
       CAST(min(m.value) AS BIGINT) AS min_value, CAST(max(m.value) AS BIGINT) AS max_value,
       count(DISTINCT m.value) = 1 AS consistent
FROM m JOIN good g ON m.run_id = g.run_id GROUP BY g.input_file, m.metric"""
