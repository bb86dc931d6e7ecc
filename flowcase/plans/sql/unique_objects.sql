-- Process objects with unique identifiers: a repeated identifier gives one extra '<id>bis' object.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no)
        process_id, row_no, cells[1] AS c0, cells[2] AS c1, len(cells) AS n
    FROM sheet_cells
),
wide AS (SELECT process_id FROM r GROUP BY process_id HAVING max(n) >= 3),
m AS (
    SELECT r.process_id, r.row_no,
        row_number() OVER (PARTITION BY r.process_id ORDER BY r.row_no) AS block_no
    FROM r JOIN wide USING (process_id)
    WHERE r.c0 = 'Group'
),
h AS (
    SELECT m.process_id, m.block_no, a.c0 AS name, b.c1 AS type, c.c1 AS object_id
    FROM m
    LEFT JOIN r a ON a.process_id = m.process_id AND a.row_no = m.row_no - 4
    LEFT JOIN r b ON b.process_id = m.process_id AND b.row_no = m.row_no - 1
    LEFT JOIN r c ON c.process_id = m.process_id AND c.row_no = m.row_no + 1
),
kept AS (SELECT * FROM h WHERE name IS DISTINCT FROM '4-eye principle'),
k AS (
    SELECT *,
        row_number() OVER (PARTITION BY process_id, object_id ORDER BY block_no) AS k,
        count(*) OVER (PARTITION BY process_id, object_id) AS m,
        max(block_no) OVER (PARTITION BY process_id, object_id) AS last_block
    FROM kept
),
placed AS (
    SELECT process_id, object_id, block_no AS place, block_no, name, type FROM k WHERE k = 1
    UNION ALL
    SELECT k.process_id, k.object_id || 'bis', k.block_no, l.block_no, l.name, l.type
    FROM k JOIN kept l
        ON l.process_id = k.process_id AND l.object_id IS NOT DISTINCT FROM k.object_id AND l.block_no = k.last_block
    WHERE k.k = 2 AND k.m >= 2
)
SELECT process_id, object_id,
    CAST(row_number() OVER (PARTITION BY process_id ORDER BY place) - 1 AS INTEGER) AS ord,
    CAST(block_no AS INTEGER) AS block_no, name, type
FROM placed
