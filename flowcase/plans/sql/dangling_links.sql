-- Link and subtask targets that name no current issue.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
rk AS (SELECT issue_key, list_concat(list_filter(flatten(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
            lambda x: [x->>'$.inwardIssue.key', x->>'$.outwardIssue.key'])), lambda k: k IS NOT NULL), list_filter(list_transform(coalesce(json_extract(fields, '$.subtasks[*]'), []::JSON[]), lambda x: x->>'$.key'), lambda k: k IS NOT NULL)) AS keys FROM cur),
e AS (SELECT issue_key, unnest(keys) AS target_key, generate_subscripts(keys, 1) AS pos FROM rk)
SELECT issue_key, CAST(pos AS INTEGER) AS pos, target_key FROM e
WHERE target_key NOT IN (SELECT issue_key FROM cur)
