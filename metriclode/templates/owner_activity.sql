-- How much the assets of each listed owner are used. Spark applies the list while it scans if the
-- list is small, and otherwise after the counts, when no owner has more than one row.
WITH activity AS (
    SELECT lower(asset_owner) AS owner_email,
           count(*) AS log_rows,
           count(DISTINCT asset_id) AS assets,
           count(DISTINCT lower(viewer)) AS viewers
    FROM {view_log}
    GROUP BY lower(asset_owner)
)
SELECT * FROM activity LEFT SEMI JOIN (@OWNER_ADDRESSES@) ON owner_email = email
