-- Per project and day, issues created, resolved and open, each counted from the issues themselves.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
texts AS (SELECT fields->>'$.project.key' AS project, fields->>'$.created' AS c, fields->>'$.resolutiondate' AS r FROM cur),
days AS (
    SELECT project,
        CASE WHEN regexp_matches(c, '^\d{4}-\d{2}-\d{2}(T.*([+-]\d{2}:?\d{2}|Z))?$') THEN CAST(timezone('UTC', TRY_CAST(c AS TIMESTAMPTZ)) AS DATE) END AS created,
        CASE WHEN regexp_matches(r, '^\d{4}-\d{2}-\d{2}(T.*([+-]\d{2}:?\d{2}|Z))?$') THEN CAST(timezone('UTC', TRY_CAST(r AS TIMESTAMPTZ)) AS DATE) END AS resolved
    FROM texts
),
kept AS (SELECT project, created, greatest(created, resolved) AS resolved FROM (SELECT project, created, resolved FROM days WHERE created IS NOT NULL AND resolved IS NOT NULL)
    UNION ALL SELECT project, created, NULL FROM days WHERE created IS NOT NULL AND resolved IS NULL),
calendar AS (
    SELECT project, CAST(unnest(generate_series(min(created), (SELECT greatest(max(created), max(resolved)) FROM kept), INTERVAL 1 DAY)) AS DATE) AS day
    FROM kept GROUP BY project
)
SELECT c.project, c.day, count(*) FILTER (WHERE k.created = c.day) AS created, count(*) FILTER (WHERE k.resolved = c.day) AS resolved,
    count(*) FILTER (WHERE k.created <= c.day AND (k.resolved IS NULL OR k.resolved > c.day)) AS open_issues
FROM calendar c JOIN kept k ON k.project IS NOT DISTINCT FROM c.project
GROUP BY c.project, c.day
