"""DuckDB reference queries for :mod:`metriclode.plans.usage` at default settings."""

from metriclode.plans.extraction_sql import (
    JOB_HISTORY,
    RECENT_PREDICATE,
    REPORT_DIRECTORY,
    VIEWS,
)
from metriclode.plans.mining_sql import (
    CANONICAL_QUERIES,
    IDENTIFIED_METRICS,
    MINING_CTES,
)

_JOBS_CTE = f"WITH jobs AS (SELECT * FROM ({JOB_HISTORY}) WHERE report_id IS NOT NULL)"
_BILLED_BYTES_AGGREGATE = (
    "CAST(coalesce(sum(greatest(total_billed_bytes, 0)), 0) AS BIGINT) AS billed_bytes"
)
COST_AGGREGATES = f"{_BILLED_BYTES_AGGREGATE}, CAST(coalesce(sum(greatest(total_slot_ms, 0)), 0) AS BIGINT) AS slot_ms"

COST_RANKING = f"""{_JOBS_CTE},
costs AS (SELECT report_id, count(*) AS job_count, {COST_AGGREGATES} FROM jobs WHERE {RECENT_PREDICATE} GROUP BY ALL)
SELECT report_id, lower(known.report_owner) AS report_owner, job_count, billed_bytes, slot_ms,
       coalesce(known.viewers, 0) AS viewers,
       billed_bytes / nullif(known.viewers, 0) AS bytes_per_viewer,
       row_number() OVER (PARTITION BY lower(known.report_owner)
                          ORDER BY billed_bytes DESC, report_id) AS owner_rank
FROM costs LEFT JOIN ({REPORT_DIRECTORY}) known USING (report_id)"""

MONTHLY_COST = f"""{_JOBS_CTE},
charged AS (
    SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(first_received_at))) AS DATE)
                  AS month_start,
           coalesce((SELECT min(business_domain) FROM saved_dashboards
                     WHERE dashboard_id = report_id), 'unassigned') AS business_domain
    FROM jobs
)
SELECT CASE grouping(business_domain, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'domain'
            ELSE 'total' END AS level,
       business_domain, month_start, count(*) AS job_count,
       count(DISTINCT report_id) AS report_count, {COST_AGGREGATES}
FROM charged GROUP BY ROLLUP (business_domain, month_start)"""

UNVIEWED_RUNNING_REPORTS = f"""{_JOBS_CTE},
running AS (
    SELECT report_id, count(*) AS job_count, {_BILLED_BYTES_AGGREGATE}, max(start_time) AS last_job_at
    FROM jobs WHERE start_time >= TIMESTAMPTZ '2024-06-02 00:00:00+00' GROUP BY report_id
), viewed AS (
    SELECT report_id, max(event_time) AS last_view_at FROM ({VIEWS})
    WHERE event_name = 'VIEW' GROUP BY report_id
)
SELECT * FROM running LEFT JOIN viewed USING (report_id)
WHERE last_view_at IS NULL OR last_view_at < TIMESTAMPTZ '2024-06-02 00:00:00+00'"""

ATTRIBUTED_JOBS = f"""{_JOBS_CTE}
SELECT job_id, jobs.report_id, event_id, viewer,
       (epoch_us(start_time) - epoch_us(event_time)) // 1000 AS delay_ms
FROM jobs LEFT JOIN ({VIEWS}) views ON jobs.report_id = views.report_id
    AND epoch_us(start_time) - epoch_us(event_time) BETWEEN 0 AND 60000000
WHERE start_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY event_time DESC, event_id DESC) = 1"""

REPEATED_COST = f"""{_JOBS_CTE},
runs AS (
    SELECT report_id, total_billed_bytes, row_number() OVER (
        PARTITION BY canonical_sql, CAST(make_timestamp(epoch_us(start_time)) AS DATE)
        ORDER BY start_time, job_id) > 1 AS is_repeat
    FROM jobs JOIN ({CANONICAL_QUERIES}) USING (query_text)
    WHERE well_formed AND start_time IS NOT NULL AND total_billed_bytes > 0
)
SELECT report_id, count(*) AS job_count, {_BILLED_BYTES_AGGREGATE}, count(*) FILTER (is_repeat) AS repeat_count,
       CAST(coalesce(sum(total_billed_bytes) FILTER (is_repeat), 0) AS BIGINT) AS repeat_bytes
FROM runs GROUP BY report_id"""

PEAK_LOAD = f"""{_JOBS_CTE},
hours AS (
    SELECT job_id, reservation, epoch_us(start_time) AS starts, epoch_us(end_time) AS ends,
           unnest(range(starts - starts % 3600000000, ends, 3600000000)) AS hour
    FROM jobs WHERE end_time > start_time
), pieces AS (
    SELECT reservation, hour, greatest(starts, hour) AS starts,
           least(ends, hour + 3600000000) AS ends
    FROM hours
)
SELECT reservation, to_timestamp(hour // 1000000) AS hour_start, count(*) AS job_count,
       sum(ends - starts) / 1000000 AS busy_seconds,
       max((SELECT count(*) FROM pieces other
            WHERE other.reservation IS NOT DISTINCT FROM piece.reservation
              AND other.hour = piece.hour AND other.starts <= piece.starts
              AND piece.starts < other.ends)) AS peak_jobs
FROM pieces piece GROUP BY reservation, hour"""

METRIC_AUDIENCE = f"""
SELECT metric_sql_core, count(DISTINCT report_id) AS report_count,
       count(DISTINCT metric_id) AS alias_count, count(DISTINCT viewer) AS viewers
FROM ({IDENTIFIED_METRICS})
LEFT JOIN (SELECT DISTINCT report_id, lower(viewer) AS viewer FROM ({VIEWS})) USING (report_id)
GROUP BY metric_sql_core"""

METRIC_COST = f"""{MINING_CTES},
shares AS (
    SELECT report_id, metric_sql_core,
           greatest(total_billed_bytes, 0) / count(*) OVER (PARTITION BY job_id) AS share
    FROM ({JOB_HISTORY})
    JOIN (SELECT DISTINCT text_id, metric_sql_core FROM mined) ON md5(query_text) = text_id
    WHERE report_id IS NOT NULL
)
SELECT metric_sql_core, count(DISTINCT report_id) AS report_count, count(*) AS job_count,
       sum(share) AS billed_bytes
FROM shares GROUP BY metric_sql_core"""
