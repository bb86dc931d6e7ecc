-- Per watcher address, the number of current watched issues listing it.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
lw AS (
    SELECT issue_key, list_filter(list_transform(arg_max(watchers, fetched_at), lambda w: w.emailAddress), lambda e: e IS NOT NULL AND e <> '') AS emails
    FROM watcher_lists GROUP BY issue_key
),
e AS (
    SELECT DISTINCT c.issue_key, unnest(lw.emails) AS email
    FROM cur c JOIN lw ON lw.issue_key = c.issue_key
    WHERE TRY_CAST(c.fields->>'$.watches.watchCount' AS INTEGER) > 0
)
SELECT email, count(*) AS n_issues FROM e GROUP BY email
