-- Highest before and after step ids per process and their signed difference.
SELECT process_id,
    max(step_id) FILTER (WHERE snapshot = 'before') AS before_max,
    max(step_id) FILTER (WHERE snapshot = 'after') AS after_max,
    CAST(coalesce(max(step_id) FILTER (WHERE snapshot = 'after'), 0)
         - coalesce(max(step_id) FILTER (WHERE snapshot = 'before'), 0) AS INTEGER) AS change
FROM step_snapshots GROUP BY process_id
