-- Per application: processes and test steps that use it as a step's supporting application.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no)
        process_id, row_no, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, len(cells) AS n
    FROM sheet_cells
),
wide AS (SELECT process_id FROM r GROUP BY process_id HAVING max(n) >= 3),
w AS (
    SELECT r.*,
        sum(CASE WHEN c0 = 'Group' THEN 1 ELSE 0 END) OVER (
            PARTITION BY process_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS block_no
    FROM r JOIN wide USING (process_id)
),
m AS (SELECT process_id, row_no, block_no FROM w WHERE c0 = 'Group'),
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
        count(*) OVER (PARTITION BY process_id, object_id) AS cnt,
        max(block_no) OVER (PARTITION BY process_id, object_id) AS last_block
    FROM kept
),
placed AS (
    SELECT process_id, object_id, block_no AS place, block_no, name, type FROM k WHERE k = 1
    UNION ALL
    SELECT k.process_id, k.object_id || 'bis', k.block_no, l.block_no, l.name, l.type
    FROM k JOIN kept l
        ON l.process_id = k.process_id AND l.object_id IS NOT DISTINCT FROM k.object_id AND l.block_no = k.last_block
    WHERE k.k = 2 AND k.cnt >= 2
),
objects AS (
    SELECT process_id, object_id,
        CAST(row_number() OVER (PARTITION BY process_id ORDER BY place) - 1 AS INTEGER) AS ord,
        block_no, name, type
    FROM placed
),
rel AS (
    SELECT process_id, block_no,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is predecessor of') AS ipo,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'creates') AS cr,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'activates') AS act,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'leads to') AS lt,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is created by') AS icb,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is activated by') AS iab,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'follows') AS fol,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'evaluates') AS ev,
        list(c1 ORDER BY row_no) FILTER (WHERE c0 = 'is assigned to') AS iat
    FROM w WHERE block_no >= 1 GROUP BY process_id, block_no
),
firstapp AS (
    SELECT process_id, block_no, c1 AS application FROM (
        SELECT process_id, block_no, c1, row_number() OVER (PARTITION BY process_id, block_no ORDER BY row_no) AS rn
        FROM w WHERE block_no >= 1 AND c0 = 'is supported by'
    ) WHERE rn = 1
),
steps AS (
    SELECT o.process_id, o.object_id, f.application
    FROM objects o JOIN firstapp f ON f.process_id = o.process_id AND f.block_no = o.block_no
    WHERE o.type = 'Function' AND f.application IS NOT NULL
)
SELECT application, count(DISTINCT process_id) AS n_processes, count(*) AS n_steps FROM steps GROUP BY application
