-- Fetches whose payload is not a JSON object, and whether a valid fetch of the key is as late or later.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
latest AS (SELECT issue_key, max(fetched_at) AS at FROM v GROUP BY issue_key)
SELECT f.fetch_id, f.issue_key, f.fetched_at, 'invalid_json' AS reason,
    coalesce(l.at >= f.fetched_at, false) AS later_valid
FROM issue_fetches f
LEFT JOIN latest l ON l.issue_key = f.issue_key
WHERE NOT (CASE WHEN json_valid(f.fields) THEN json_type(f.fields) = 'OBJECT' ELSE false END)
