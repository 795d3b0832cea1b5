"""DuckDB reference queries for :mod:`metriclode.plans.extraction` with default settings."""

RECENT_PREDICATE = "received_at >= TIMESTAMPTZ '2024-02-29 00:00:00+00'"

VIEWS = """
SELECT *, replace(replace(asset_id, 'https://bi.example.com/reporting/', ''),
                  'https://old-bi.example.com/reporting/', '') AS report_id
FROM view_log"""

FLAT_JOBS = """
SELECT entry_id, received_at, payload.job.name.job_id AS job_id,
       payload.auth.principal_email AS username,
       [label.value FOR label IN payload.job.config.labels IF label.key = 'report_id'][1]
           AS report_id,
       payload.job.stats.start_time AS start_time, payload.job.stats.end_time AS end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 1000000 AS runtime_seconds,
       payload.job.stats.total_slot_ms AS total_slot_ms,
       payload.job.stats.total_processed_bytes AS total_processed_bytes,
       payload.job.stats.total_billed_bytes AS total_billed_bytes,
       payload.job.stats.reservation AS reservation,
       payload.job.config.query.query AS query_text
FROM job_log"""

JOB_HISTORY = f"""
SELECT job_id, * EXCLUDE (job_id), min(received_at) OVER (PARTITION BY job_id) AS first_received_at
FROM ({FLAT_JOBS})
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY end_time IS NULL, received_at DESC, entry_id DESC) = 1"""

JOB_LOG_PROBLEMS = """
WITH logged AS (
    SELECT entry_id, payload.auth.principal_email AS username, payload.job AS job,
           [label.value FOR label IN payload.job.config.labels IF label.key = 'report_id']
               AS reports
    FROM job_log
), found AS (
    SELECT entry_id, unnest([
        CASE WHEN coalesce(job.name.job_id, '') = '' THEN 'no_job_id' END,
        CASE WHEN coalesce(username, '') = '' THEN 'no_user' END,
        CASE WHEN coalesce(job.config.query.query, '') = '' THEN 'no_sql' END,
        CASE WHEN job.stats.start_time IS NULL OR job.stats.end_time IS NULL THEN 'no_time' END,
        CASE WHEN job.stats.end_time < job.stats.start_time THEN 'ends_before_start' END,
        CASE WHEN job.stats.total_slot_ms < 0 OR job.stats.total_processed_bytes < 0
                  OR job.stats.total_billed_bytes < 0 THEN 'negative_cost' END,
        CASE WHEN len([id FOR id IN reports IF coalesce(id, '') = '']) > 0
             THEN 'empty_report_label' END,
        CASE WHEN len(reports) > 1 THEN 'repeated_report_label' END]) AS problem
    FROM logged
)
SELECT entry_id, problem, count(*) AS log_rows FROM found WHERE problem IS NOT NULL GROUP BY ALL"""

POPULAR_REPORTS = f"""
SELECT asset_id, asset_title, asset_owner, report_id, count(DISTINCT viewer) AS viewers
FROM ({VIEWS}) GROUP BY ALL HAVING viewers >= 3"""

REPORT_DIRECTORY = f"""
SELECT report_id,
       first(asset_title ORDER BY event_time DESC, event_id DESC)
           FILTER (asset_title IS NOT NULL) AS report_name,
       first(asset_owner ORDER BY event_time DESC, event_id DESC)
           FILTER (asset_owner IS NOT NULL) AS report_owner,
       count(DISTINCT asset_title) AS title_count, count(DISTINCT asset_owner) AS owner_count,
       count(DISTINCT asset_id) AS address_count, count(DISTINCT lower(viewer)) AS viewers,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({VIEWS}) WHERE report_id IS NOT NULL GROUP BY report_id"""

OWNER_ACTIVITY = """
SELECT lower(asset_owner) AS owner_email, count(*) AS log_rows,
       count(DISTINCT asset_id) AS assets, count(DISTINCT lower(viewer)) AS viewers
FROM view_log WHERE lower(asset_owner) IN (SELECT lower(email) FROM owner_list) GROUP BY ALL"""

_STEPS_TEMPLATE = f"""
WITH views AS (SELECT * FROM ({VIEWS}) WHERE {{views}}),
popular AS (
    SELECT asset_id, asset_title, asset_owner, report_id FROM views
    WHERE {{listings}} GROUP BY ALL HAVING count(DISTINCT viewer) >= 3
), known AS (
    SELECT DISTINCT lower(viewer) AS username FROM views
    WHERE viewer IS NOT NULL AND asset_id IN (SELECT asset_id FROM popular)
), logged AS ({FLAT_JOBS}),
recent AS (SELECT * FROM logged WHERE {{jobs}}),
labelled AS (SELECT * FROM recent WHERE report_id IS NOT NULL),
known_user AS (SELECT * FROM labelled WHERE username IN (SELECT username FROM known)),
paired AS (
    SELECT job_id, username, asset_title AS report_name, asset_owner, report_id, start_time,
           end_time, runtime_seconds, total_slot_ms, total_processed_bytes, total_billed_bytes,
           reservation, query_text
    FROM known_user JOIN popular USING (report_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY
        md5(job_id) NULLS FIRST, username, report_name NULLS FIRST, asset_owner NULLS FIRST,
        start_time NULLS FIRST, end_time NULLS FIRST, total_slot_ms NULLS FIRST,
        total_processed_bytes NULLS FIRST, total_billed_bytes NULLS FIRST,
        reservation NULLS FIRST, query_text NULLS FIRST) AS sample_no
    FROM paired
), sampled AS (SELECT * EXCLUDE (sample_no) FROM ranked WHERE sample_no <= 6)"""

EXTRACTION_STEPS = _STEPS_TEMPLATE.format(
    views="true", listings="true", jobs=RECENT_PREDICATE
)
SAMPLED_JOBS = f"{EXTRACTION_STEPS} SELECT * FROM sampled"

_OWNER_FILTERED_STEPS = _STEPS_TEMPLATE.format(
    views="true",
    listings="lower(asset_owner) IN (SELECT lower(email) FROM owner_list)",
    jobs=RECENT_PREDICATE,
)
OWNERS_SAMPLED_JOBS = f"{_OWNER_FILTERED_STEPS} SELECT * FROM sampled"

_PREVIOUS_MONTH_STEPS = _STEPS_TEMPLATE.format(
    views="event_time < TIMESTAMPTZ '2024-08-01 00:00:00+00'",
    listings="true",
    jobs="""received_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00'
        AND received_at < TIMESTAMPTZ '2024-08-01 00:00:00+00'""",
)
SAMPLE_CHANGES = f"""
WITH earlier AS ({_PREVIOUS_MONTH_STEPS} SELECT report_id, job_id FROM sampled),
later AS ({EXTRACTION_STEPS} SELECT report_id, job_id FROM sampled),
changes AS (
    SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'dropped' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, 'kept' FROM (FROM earlier INTERSECT FROM later)
)
SELECT *, report_id IN (SELECT report_id FROM changes WHERE change_kind <> 'kept') AS report_changed
FROM changes"""

_COUNT_AGGREGATES = """count(*) AS row_count, count(DISTINCT job_id) AS job_count,
    count(DISTINCT report_id) AS report_count"""
EXTRACTION_FUNNEL = f"""{EXTRACTION_STEPS}
SELECT 1 AS step_no, 'logged' AS step_name, {_COUNT_AGGREGATES} FROM logged
UNION ALL SELECT 2, 'recent', {_COUNT_AGGREGATES} FROM recent
UNION ALL SELECT 3, 'labelled', {_COUNT_AGGREGATES} FROM labelled
UNION ALL SELECT 4, 'known_user', {_COUNT_AGGREGATES} FROM known_user
UNION ALL SELECT 5, 'popular', {_COUNT_AGGREGATES} FROM known_user SEMI JOIN popular USING (report_id)
UNION ALL SELECT 6, 'paired', {_COUNT_AGGREGATES} FROM paired
UNION ALL SELECT 7, 'sampled', {_COUNT_AGGREGATES} FROM sampled"""

CLEANED_SAMPLE = f"""
WITH popular AS (SELECT * FROM ({REPORT_DIRECTORY}) WHERE viewers >= 3),
known AS (SELECT lower(viewer) FROM ({VIEWS}) SEMI JOIN popular USING (report_id))
SELECT report_id,
       CAST(row_number() OVER (PARTITION BY report_id ORDER BY md5(job_id)) AS INT) AS sample_no,
       job_id, username, report_name, report_owner, start_time, runtime_seconds, query_text
FROM ({JOB_HISTORY}) JOIN popular USING (report_id)
WHERE {RECENT_PREDICATE} AND lower(username) IN (FROM known)
QUALIFY sample_no <= 6"""
