-- Added and removed steps when a process's step count changed, otherwise its modified cells.
WITH sz AS (
    SELECT process_id,
        CAST(coalesce(max(step_id) FILTER (WHERE snapshot = 'after'), 0)
             - coalesce(max(step_id) FILTER (WHERE snapshot = 'before'), 0) AS INTEGER) AS size_change
    FROM step_snapshots GROUP BY process_id
),
b AS (SELECT * FROM step_snapshots WHERE snapshot = 'before'),
a AS (SELECT * FROM step_snapshots WHERE snapshot = 'after')
SELECT a.process_id, a.step_id, 'added' AS change, CAST(NULL AS VARCHAR) AS field, CAST(NULL AS VARCHAR) AS new_value, sz.size_change
FROM a JOIN sz USING (process_id)
WHERE sz.size_change <> 0 AND NOT EXISTS (SELECT 1 FROM b WHERE b.process_id = a.process_id AND b.step_id = a.step_id)
UNION ALL
SELECT b.process_id, b.step_id, 'removed', NULL, NULL, sz.size_change
FROM b JOIN sz USING (process_id)
WHERE sz.size_change <> 0 AND NOT EXISTS (SELECT 1 FROM a WHERE a.process_id = b.process_id AND a.step_id = b.step_id)
UNION ALL
SELECT a.process_id, a.step_id, 'modified', u.field, u.new_value, sz.size_change
FROM a JOIN b ON a.process_id = b.process_id AND a.step_id = b.step_id
JOIN sz ON sz.process_id = a.process_id
CROSS JOIN LATERAL (
    SELECT 'test_step' AS field, a.test_step AS new_value WHERE a.test_step IS DISTINCT FROM b.test_step
    UNION ALL SELECT 'expected_result', a.expected_result WHERE a.expected_result IS DISTINCT FROM b.expected_result
    UNION ALL SELECT 'test_data', a.test_data WHERE a.test_data IS DISTINCT FROM b.test_data
) u
WHERE sz.size_change = 0
