-- Owner account per process: default without an owner row, an error text when the name is unmapped.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no) process_id, row_no, cells[1] AS c0, cells[2] AS c1 FROM sheet_cells
),
p AS (SELECT DISTINCT process_id FROM sheet_cells),
o AS (
    SELECT process_id, c1 AS owner_name FROM (
        SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY row_no) AS rn
        FROM r WHERE row_no > 0 AND c0 = 'Process Owner'
    ) WHERE rn = 1
)
SELECT p.process_id, o.owner_name,
    CASE WHEN o.process_id IS NULL THEN 'u100000'
         WHEN a.account IS NOT NULL THEN a.account
         ELSE 'No mapping id for user: ''' || coalesce(o.owner_name, 'None') || '''' END AS account,
    (o.process_id IS NULL OR a.account IS NOT NULL) AS owner_mapped
FROM p
LEFT JOIN o ON o.process_id = p.process_id
LEFT JOIN owner_accounts a ON a.owner_name = o.owner_name
