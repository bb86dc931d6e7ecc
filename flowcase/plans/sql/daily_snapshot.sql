-- Extract of the PAY project's current issues as of the end of 2026-06-30 (UTC).
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
      AND fetched_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND split_part(issue_key, '-', 1) = 'PAY'
),
cur AS (
    SELECT issue_key, fetch_id, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT DATE '2026-06-30' AS day, issue_key, fetch_id, fields FROM cur
