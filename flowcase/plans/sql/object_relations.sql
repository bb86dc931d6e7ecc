-- Target names of the nine relation kinds per object block, in row order.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no)
        process_id, row_no, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, len(cells) AS n
    FROM sheet_cells
),
w AS (
    SELECT *,
        max(n) OVER (PARTITION BY process_id) AS width,
        sum(CASE WHEN c0 = 'Group' THEN 1 ELSE 0 END) OVER (
            PARTITION BY process_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS blk
    FROM r
),
b AS (SELECT process_id, row_no, CAST(blk AS INTEGER) AS block_no, c0, c1 FROM w WHERE width >= 3 AND blk >= 1)
SELECT process_id, block_no,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'activates'), []::VARCHAR[]) AS activates,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is predecessor of'), []::VARCHAR[]) AS is_predecessor_of,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'follows'), []::VARCHAR[]) AS follows,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'creates'), []::VARCHAR[]) AS creates,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'evaluates'), []::VARCHAR[]) AS evaluates,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'leads to'), []::VARCHAR[]) AS leads_to,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is assigned to'), []::VARCHAR[]) AS is_assigned_to,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is activated by'), []::VARCHAR[]) AS is_activated_by,
    coalesce(list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is created by'), []::VARCHAR[]) AS is_created_by
FROM b
GROUP BY process_id, block_no
