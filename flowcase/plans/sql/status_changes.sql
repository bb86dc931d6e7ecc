-- Valid fetches whose status differs from the previous valid fetch of the same issue.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
s AS (
    SELECT issue_key, fetch_id, fetched_at, fields->>'$.status.name' AS to_status,
        lag(fields->>'$.status.name') OVER (PARTITION BY issue_key ORDER BY fetched_at, fetch_id) AS from_status,
        row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at, fetch_id) AS n
    FROM v
)
SELECT issue_key, fetch_id, fetched_at, from_status, to_status FROM s
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
