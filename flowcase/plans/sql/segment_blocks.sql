-- Rows of each process sheet assigned to the object block that contains them.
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
)
SELECT process_id, row_no, CAST(blk AS INTEGER) AS block_no, c0, c1, c2
FROM w
WHERE width >= 3 AND blk >= 1
