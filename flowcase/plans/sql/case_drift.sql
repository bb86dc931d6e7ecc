-- Fields in which a live test case differs from its stored generated payload.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
entries AS (
    SELECT s.save_id, s.saved_at, e.pos, j.key AS description, j.value AS payload, j.id AS mpos
    FROM payload_saves s,
        LATERAL (SELECT unnest(json_extract(s.body, '$[*]')) AS entry, generate_subscripts(json_extract(s.body, '$[*]'), 1) AS pos) e,
        LATERAL json_each(e.entry) j
    WHERE CASE WHEN json_valid(s.body) THEN json_type(s.body) = 'ARRAY' ELSE false END
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY description ORDER BY saved_at, save_id, pos, mpos) AS rn,
        count(*) OVER (PARTITION BY description) AS n
    FROM entries
),
store AS (SELECT description, payload, save_id, n FROM ranked WHERE rn = 1),
keys AS (SELECT DISTINCT issue_key FROM process_registry WHERE issue_key IS NOT NULL AND issue_key <> ''),
live AS (SELECT c.issue_key, c.fields FROM cur c JOIN keys USING (issue_key)),
j AS (
    SELECT l.issue_key, l.fields->>'$.description' AS description, l.fields AS f, s.payload->'$.fields' AS p, s.description IS NOT NULL AS matched
    FROM live l LEFT JOIN store s ON s.description = l.fields->>'$.description'
),
cmp AS (
    SELECT issue_key, 'description' AS field, description AS online, CAST(NULL AS VARCHAR) AS offline FROM j
    WHERE NOT matched AND description IS NOT NULL
    UNION ALL
    SELECT issue_key, x.field, x.online, x.offline FROM j,
    LATERAL (
        SELECT 'responsible' AS field, f->>'$.customfield_15380.name' AS online, p->>'$.customfield_15380.name' AS offline
        UNION ALL SELECT 'assignee', f->>'$.assignee.name', p->>'$.assignee.name'
        UNION ALL SELECT 'reporter', f->>'$.reporter.name', p->>'$.reporter.name'
        UNION ALL SELECT 'priority', f->>'$.priority.name', p->>'$.priority.name'
        UNION ALL SELECT 'applications', array_to_string(json_extract_string(f, '$.customfield_16181[*]'), ', '),
                                         array_to_string(json_extract_string(p, '$.customfield_16181[*]'), ', ')
        UNION ALL SELECT 'summary', f->>'$.summary', p->>'$.summary'
        UNION ALL SELECT 'steps', array_to_string(json_extract_string(f, '$.customfield_17284.steps[*].step'), chr(10)),
                                  array_to_string(json_extract_string(p, '$.customfield_17284.steps[*].step'), chr(10))
        UNION ALL SELECT 'location', f->>'$.customfield_17291', p->>'$.customfield_17291'
    ) x
    WHERE matched AND x.online IS DISTINCT FROM x.offline
      AND NOT (x.field = 'location' AND x.offline IS NOT DISTINCT FROM x.online || ' ')
)
SELECT issue_key, field, online, offline FROM cmp
