-- Per release, deployment issues whose TEST, UAT and PRD dates run backwards.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
dep AS (
    SELECT issue_key, fields, fields->>'$.customfield_11880[0].value' AS environment FROM cur
    WHERE fields->>'$.issuetype.name' = 'Deployment'
),
lk AS (SELECT issue_key, list_filter(flatten(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
            lambda x: [x->>'$.inwardIssue.key', x->>'$.outwardIssue.key'])), lambda k: k IS NOT NULL) AS keys FROM dep),
sl AS (SELECT issue_key, unnest(keys) AS linked_key, generate_subscripts(keys, 1) AS pos FROM lk),
writes AS (
    SELECT issue_key, 0 AS pos, environment AS env, fields->>'$.customfield_10091' AS value FROM dep
    UNION ALL
    SELECT sl.issue_key, sl.pos,
        CASE WHEN c.fields->>'$.issuetype.name' = 'Deployment' THEN c.fields->>'$.customfield_11880[0].value' ELSE 'PRD' END,
        CASE WHEN c.fields->>'$.issuetype.name' = 'Deployment' THEN c.fields->>'$.customfield_10091' ELSE c.fields->>'$.customfield_11483' END
    FROM sl JOIN cur c ON c.issue_key = sl.linked_key
    WHERE c.fields->>'$.issuetype.name' IN ('Deployment', 'Normal Change', 'Standard Change')
),
lastw AS (
    SELECT issue_key, env, value FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key, env ORDER BY pos DESC) AS rn
        FROM writes WHERE env IN ('TEST', 'UAT', 'PRD')
    ) WHERE rn = 1
),
d AS (
    SELECT dep.issue_key, dep.fields, dep.environment,
        CASE WHEN regexp_matches((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'TEST'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
         THEN try_strptime((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'TEST'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'Europe/Luxembourg' END AS test_date,
        CASE WHEN regexp_matches((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'UAT'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
         THEN try_strptime((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'UAT'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'Europe/Luxembourg' END AS uat_date,
        CASE WHEN regexp_matches((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'PRD'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
         THEN try_strptime((SELECT value FROM lastw WHERE lastw.issue_key = dep.issue_key AND env = 'PRD'), '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'Europe/Luxembourg' END AS prd_date
    FROM dep
),
inv AS (
    SELECT issue_key, environment, test_date, uat_date, prd_date,
        list_filter([
            CASE WHEN test_date > uat_date THEN 'TEST after UAT' END,
            CASE WHEN uat_date > prd_date THEN 'UAT after PRD' END,
            CASE WHEN test_date > prd_date THEN 'TEST after PRD' END
        ], lambda x: x IS NOT NULL) AS inv
    FROM d
),
names AS (
    SELECT issue_key, list_distinct(coalesce(json_extract_string(fields, '$.fixVersions[*].name'), [])) AS n FROM cur
),
rel AS (
    SELECT issue_key, unnest(CASE WHEN len(n) = 0 THEN [NULL::VARCHAR] ELSE n END) AS release FROM names
)
SELECT rel.release, inv.issue_key, inv.environment, inv.test_date, inv.uat_date, inv.prd_date,
    array_to_string(inv.inv, ', ') AS inversions
FROM inv JOIN rel ON rel.issue_key = inv.issue_key
WHERE len(inv.inv) > 0
