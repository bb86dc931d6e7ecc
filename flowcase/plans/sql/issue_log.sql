-- The flat log of every current issue.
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
x AS (
    SELECT c.issue_key, c.fields,
        CASE WHEN TRY_CAST(c.fields->>'$.watches.watchCount' AS INTEGER) > 0 THEN lw.emails END AS w,
        json_extract_string(c.fields, '$.labels[*]') AS lab,
        list_filter(list_concat(list_transform(coalesce(json_extract(fields, '$.issuelinks[*]'), []::JSON[]),
            lambda x: coalesce(x->>'$.inwardIssue.key', x->>'$.outwardIssue.key')), list_filter(list_transform(coalesce(json_extract(fields, '$.subtasks[*]'), []::JSON[]), lambda x: x->>'$.key'), lambda k: k IS NOT NULL)), lambda k: k IS NOT NULL) AS rel
    FROM cur c LEFT JOIN lw ON lw.issue_key = c.issue_key
)
SELECT issue_key,
    fields->>'$.summary' AS summary,
    regexp_replace(fields->>'$.description', '\{[^(aeiu)]*\}', '', 'g') AS description,
    fields->>'$.environment' AS environment,
    fields->>'$.issuetype.name' AS issuetype,
    fields->>'$.project.name' AS project,
    fields->>'$.status.name' AS status,
    fields->>'$.priority.name' AS priority,
    fields->>'$.resolution.name' AS resolution,
    fields->>'$.assignee.displayName' AS assignee,
    fields->>'$.reporter.displayName' AS reporter,
    fields->>'$.creator.displayName' AS creator,
    CASE WHEN regexp_matches(fields->>'$.created', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.created', '%Y-%m-%d')
             WHEN regexp_matches(fields->>'$.created', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
             THEN try_strptime(fields->>'$.created', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS created,
    CASE WHEN regexp_matches(fields->>'$.updated', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.updated', '%Y-%m-%d')
             WHEN regexp_matches(fields->>'$.updated', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
             THEN try_strptime(fields->>'$.updated', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS updated,
    CASE WHEN regexp_matches(fields->>'$.resolutiondate', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.resolutiondate', '%Y-%m-%d')
             WHEN regexp_matches(fields->>'$.resolutiondate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
             THEN try_strptime(fields->>'$.resolutiondate', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS resolutiondate,
    CASE WHEN regexp_matches(fields->>'$.duedate', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.duedate', '%Y-%m-%d')
             WHEN regexp_matches(fields->>'$.duedate', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
             THEN try_strptime(fields->>'$.duedate', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS duedate,
    CASE WHEN regexp_matches(fields->>'$.lastViewed', '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(fields->>'$.lastViewed', '%Y-%m-%d')
             WHEN regexp_matches(fields->>'$.lastViewed', '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$')
             THEN try_strptime(fields->>'$.lastViewed', '%Y-%m-%dT%H:%M:%S.%g%z') AT TIME ZONE 'UTC' END AS lastviewed,
    TRY_CAST(fields->>'$.timeoriginalestimate' AS BIGINT) AS timeoriginalestimate,
    TRY_CAST(fields->>'$.aggregatetimeoriginalestimate' AS BIGINT) AS aggregatetimeoriginalestimate,
    TRY_CAST(fields->>'$.timeestimate' AS BIGINT) AS timeestimate,
    TRY_CAST(fields->>'$.aggregatetimeestimate' AS BIGINT) AS aggregatetimeestimate,
    TRY_CAST(fields->>'$.timespent' AS BIGINT) AS timespent,
    TRY_CAST(fields->>'$.aggregatetimespent' AS BIGINT) AS aggregatetimespent,
    TRY_CAST(fields->>'$.workratio' AS BIGINT) AS workratio,
    TRY_CAST(fields->>'$.progress.percent' AS INTEGER) AS progress,
    TRY_CAST(fields->>'$.aggregateprogress.percent' AS INTEGER) AS aggregateprogress,
    fields->>'$.parent.key' AS parent,
    TRY_CAST(fields->>'$.votes.votes' AS INTEGER) AS votes,
    fields->>'$.versions[0].name' AS version,
    fields->>'$.fixVersions[0].name' AS fix_version,
    fields->>'$.customfield_12706[0]' AS psp,
    fields->>'$.customfield_10100.emailAddress' AS business_representative,
    fields->>'$.customfield_12383[0].emailAddress' AS business_analyst,
    CASE WHEN len(lab) > 0 THEN lab END AS labels,
    CASE WHEN len(w) > 0 THEN w END AS watchers,
    CASE WHEN len(rel) > 0 THEN rel END AS related_keys
FROM x
