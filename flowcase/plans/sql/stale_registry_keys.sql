-- Registry issue keys with no current issue, or whose current issue is not a Test.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
k AS (SELECT issue_key, min(seq) AS first_seq FROM process_registry WHERE issue_key IS NOT NULL AND issue_key <> '' GROUP BY issue_key)
SELECT k.issue_key, k.first_seq, CASE WHEN c.issue_key IS NULL THEN 'missing' ELSE 'not_test' END AS reason
FROM k LEFT JOIN cur c ON c.issue_key = k.issue_key
WHERE c.issue_key IS NULL OR (c.fields->>'$.issuetype.name') IS DISTINCT FROM 'Test'
