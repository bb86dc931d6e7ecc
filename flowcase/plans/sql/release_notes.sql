-- Current issues planned for release R2025.03.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
)
SELECT issue_key, fields->>'$.issuetype.name' AS issuetype, fields->>'$.summary' AS summary,
    fields->>'$.status.name' AS status, fields->>'$.description' AS description,
    fields->>'$.reporter.displayName' AS reporter, fields->>'$.assignee.displayName' AS assignee,
    fields->>'$.customfield_12706[0]' AS psp
FROM cur
WHERE list_contains(json_extract_string(fields, '$.fixVersions[*].name'), 'R2025.03')
