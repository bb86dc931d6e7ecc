-- Exported steps ranked per snapshot by trigger order read as an integer, nulls last.
WITH s AS (SELECT snap_row_id, process_id, snapshot, step_id, TRY_CAST(trim(trigger_order) AS INTEGER) AS value FROM step_snapshots)
SELECT snap_row_id, process_id, snapshot, step_id, value,
    CAST(row_number() OVER (PARTITION BY process_id, snapshot ORDER BY value ASC NULLS LAST, step_id, snap_row_id) AS INTEGER) AS rank
FROM s
