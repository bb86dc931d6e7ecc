-- Per project and issue type: current issues, resolved ones and mean hours to resolution.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
h AS (
    SELECT fields->>'$.project.key' AS project, fields->>'$.issuetype.name' AS issuetype,
        (epoch_us(CASE WHEN regexp_matches(fields->>'$.resolutiondate', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.resolutiondate', '%Y-%m-%d')
         WHEN regexp_matches(fields->>'$.resolutiondate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
         THEN try_strptime(fields->>'$.resolutiondate', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END)
         - epoch_us(CASE WHEN regexp_matches(fields->>'$.created', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.created', '%Y-%m-%d')
         WHEN regexp_matches(fields->>'$.created', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
         THEN try_strptime(fields->>'$.created', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END)) / 3600000000.0 AS hours
    FROM cur
)
SELECT project, issuetype, count(*) AS n_issues, count(hours) AS n_resolved, avg(hours) AS mean_resolution_hours
FROM h GROUP BY project, issuetype
