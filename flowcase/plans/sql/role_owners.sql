-- Owner of each role: the first Remark/Example row after the role's last mention in the process.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no)
        process_id, row_no, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2
    FROM sheet_cells
),
mention AS (
    SELECT process_id, c1 AS role, max(row_no) AS last_row
    FROM r WHERE c2 = 'Role' AND c1 IS NOT NULL
    GROUP BY process_id, c1
),
nxt AS (
    SELECT mention.process_id, mention.role, rem.c1 AS owner,
        row_number() OVER (PARTITION BY mention.process_id, mention.role ORDER BY rem.row_no) AS rn
    FROM mention
    JOIN r rem ON rem.process_id = mention.process_id AND rem.row_no > mention.last_row AND rem.c0 = 'Remark/Example'
)
SELECT mention.process_id, mention.role, coalesce(nxt.owner, '') AS owner
FROM mention
LEFT JOIN nxt ON nxt.process_id = mention.process_id AND nxt.role = mention.role AND nxt.rn = 1
