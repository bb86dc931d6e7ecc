-- Unmapped process owner names and how many processes carry each.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no) process_id, row_no, cells[1] AS c0, cells[2] AS c1 FROM sheet_cells
),
o AS (
    SELECT process_id, c1 AS owner_name FROM (
        SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY row_no) AS rn
        FROM r WHERE row_no > 0 AND c0 = 'Process Owner'
    ) WHERE rn = 1
)
SELECT owner_name, count(*) AS n_processes
FROM o
WHERE NOT EXISTS (SELECT 1 FROM owner_accounts a WHERE a.owner_name = o.owner_name)
GROUP BY owner_name
