-- The current issue per key: its newest valid fetch, with the count and first time of its valid fetches.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
agg AS (SELECT issue_key, CAST(count(*) AS INTEGER) AS n_fetches, min(fetched_at) AS first_fetched_at FROM v GROUP BY issue_key)
SELECT c.issue_key, c.fetch_id, c.fetched_at, c.fields, a.n_fetches, a.first_fetched_at
FROM cur c JOIN agg a USING (issue_key)
