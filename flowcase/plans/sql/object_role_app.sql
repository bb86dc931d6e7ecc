-- First role (with its owner) and first supporting application of every object block.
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
b AS (SELECT process_id, row_no, CAST(blk AS INTEGER) AS block_no, c0, c1, c2 FROM w WHERE width >= 3 AND blk >= 1),
mention AS (
    SELECT process_id, c1 AS role, max(row_no) AS last_row
    FROM r WHERE c2 = 'Role' AND c1 IS NOT NULL GROUP BY process_id, c1
),
nxt AS (
    SELECT mention.process_id, mention.role, rem.c1 AS owner,
        row_number() OVER (PARTITION BY mention.process_id, mention.role ORDER BY rem.row_no) AS rn
    FROM mention
    JOIN r rem ON rem.process_id = mention.process_id AND rem.row_no > mention.last_row AND rem.c0 = 'Remark/Example'
),
owners AS (
    SELECT mention.process_id, mention.role, coalesce(nxt.owner, '') AS owner
    FROM mention LEFT JOIN nxt ON nxt.process_id = mention.process_id AND nxt.role = mention.role AND nxt.rn = 1
),
f AS (
    SELECT process_id, block_no,
        min(row_no) FILTER (WHERE c2 = 'Role') AS role_row,
        min(row_no) FILTER (WHERE c0 = 'is supported by') AS app_row
    FROM b GROUP BY process_id, block_no
)
SELECT f.process_id, f.block_no,
    CASE WHEN f.role_row IS NOT NULL THEN rr.c1 || ' - ' || coalesce(o.owner, '') END AS role,
    ar.c1 AS application
FROM f
LEFT JOIN r rr ON rr.process_id = f.process_id AND rr.row_no = f.role_row
LEFT JOIN r ar ON ar.process_id = f.process_id AND ar.row_no = f.app_row
LEFT JOIN owners o ON o.process_id = f.process_id AND o.role = rr.c1
