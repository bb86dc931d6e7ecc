-- Member names kept and dropped when pruning custom fields to the kept ids.
WITH v AS (
    SELECT * FROM issue_fetches
    WHERE CASE WHEN json_valid(fields) THEN json_type(fields) = 'OBJECT' ELSE false END
),
cur AS (
    SELECT issue_key, fetch_id, fetched_at, fields FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) WHERE rn = 1
),
k AS (SELECT fetch_id, issue_key, json_keys(fields) AS names FROM v),
f AS (
    SELECT fetch_id, issue_key, names,
        list_filter(names, lambda n: NOT contains(n, 'customfield') OR contains(n, '10091') OR contains(n, '11483')
            OR contains(n, '11880') OR contains(n, '12705') OR contains(n, '12706') OR contains(n, '13180')
            OR contains(n, '16880')) AS kept
    FROM k
)
SELECT fetch_id, issue_key, list_sort(kept) AS kept_names,
    list_sort(list_filter(names, lambda n: NOT list_contains(kept, n))) AS dropped
FROM f
