-- Processes whose successor graph has a cycle, with the number of objects on cycles.
WITH RECURSIVE r AS (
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
adj AS (
    SELECT o.process_id, o.object_id, o.ord, o.name, o.type,
        list_concat(list_concat(list_concat(list_concat(coalesce(rel.icb, []::VARCHAR[]), coalesce(rel.iab, []::VARCHAR[])),
            coalesce(rel.fol, []::VARCHAR[])), coalesce(rel.ev, []::VARCHAR[])), coalesce(rel.iat, []::VARCHAR[])) AS prev,
        list_concat(list_concat(list_concat(coalesce(rel.ipo, []::VARCHAR[]), coalesce(rel.cr, []::VARCHAR[])),
            coalesce(rel.act, []::VARCHAR[])), coalesce(rel.lt, []::VARCHAR[])) AS next
    FROM objects o LEFT JOIN rel ON rel.process_id = o.process_id AND rel.block_no = o.block_no
),
fbn AS (
    SELECT a.process_id, a.name, a.ord AS t_ord, a.prev AS t_prev
    FROM adj a
    JOIN (SELECT process_id, name, min(ord) AS o FROM adj WHERE name IS NOT NULL GROUP BY process_id, name) f
        ON f.process_id = a.process_id AND f.o = a.ord
),
rules AS (
    SELECT x.process_id, x.ord AS rule_ord, x.prev AS P, x.next AS N, pn.t_ord AS p_ord, nn.t_ord AS n_ord, nn.t_prev AS n_prev
    FROM adj x
    LEFT JOIN fbn pn ON pn.process_id = x.process_id AND len(x.prev) = 1 AND pn.name = x.prev[1]
    LEFT JOIN fbn nn ON nn.process_id = x.process_id AND len(x.next) = 1 AND nn.name = x.next[1]
    WHERE x.type = 'Rule' AND len(x.prev) > 0 AND len(x.next) > 0
),
ns AS (SELECT process_id, rule_ord, P, N, p_ord, n_ord, unnest(N) AS elem, generate_subscripts(N, 1) AS j FROM rules),
ps AS (SELECT process_id, rule_ord, P, N, p_ord, n_ord, unnest(P) AS elem, generate_subscripts(P, 1) AS j FROM rules),
writes AS (
    SELECT ns.process_id, e.t_ord AS target, 'prev' AS lst, ns.P AS value, ns.rule_ord, 1 AS step, ns.j
    FROM ns JOIN fbn e ON e.process_id = ns.process_id AND e.name = ns.elem WHERE ns.n_ord IS NULL
    UNION ALL
    SELECT ns.process_id, ns.p_ord, 'next', [ns.elem], ns.rule_ord, 1, ns.j
    FROM ns WHERE ns.n_ord IS NULL AND ns.p_ord IS NOT NULL
    UNION ALL
    SELECT ps.process_id, e.t_ord, 'next', ps.N, ps.rule_ord, 3, ps.j
    FROM ps JOIN fbn e ON e.process_id = ps.process_id AND e.name = ps.elem WHERE ps.p_ord IS NULL
    UNION ALL
    SELECT ps.process_id, ps.n_ord, 'prev', [ps.elem], ps.rule_ord, 3, ps.j
    FROM ps WHERE ps.p_ord IS NULL AND ps.n_ord IS NOT NULL
),
lastw AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY process_id, target, lst ORDER BY rule_ord DESC, step DESC, j DESC) AS rn
        FROM writes
    ) WHERE rn = 1
),
dflt AS (SELECT DISTINCT process_id, n_ord AS target FROM rules WHERE n_ord IS NOT NULL AND len(n_prev) = 0),
rw AS (
    SELECT a.process_id, a.object_id, a.ord, a.name, a.type,
        CASE WHEN wp.value IS NOT NULL OR wp.target IS NOT NULL THEN wp.value
             WHEN d.target IS NOT NULL THEN ['%']
             ELSE a.prev END AS prev,
        CASE WHEN wn.target IS NOT NULL THEN wn.value ELSE a.next END AS next
    FROM adj a
    LEFT JOIN lastw wp ON wp.process_id = a.process_id AND wp.target = a.ord AND wp.lst = 'prev'
    LEFT JOIN lastw wn ON wn.process_id = a.process_id AND wn.target = a.ord AND wn.lst = 'next'
    LEFT JOIN dflt d ON d.process_id = a.process_id AND d.target = a.ord
),
edges AS (SELECT DISTINCT a.process_id, a.ord AS src, o.ord AS dst FROM rw a JOIN rw o ON o.process_id = a.process_id AND list_contains(a.next, o.name)),
clo(process_id, src, dst) AS (
    SELECT process_id, src, dst FROM edges
    UNION
    SELECT c.process_id, c.src, e.dst FROM clo c JOIN edges e ON e.process_id = c.process_id AND e.src = c.dst
)
SELECT process_id, count(*) AS cycle_objects FROM clo WHERE src = dst GROUP BY process_id
