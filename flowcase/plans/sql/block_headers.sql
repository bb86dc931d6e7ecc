-- Header cells of every object block, read by row number relative to its Group marker.
WITH r AS (
    SELECT DISTINCT ON (process_id, row_no)
        process_id, row_no, cells[1] AS c0, cells[2] AS c1, len(cells) AS n
    FROM sheet_cells
),
wide AS (
    SELECT process_id, max(row_no) AS last_row FROM r GROUP BY process_id HAVING max(n) >= 3
),
m AS (
    SELECT r.process_id, r.row_no, r.c1 AS group_name, wide.last_row,
        row_number() OVER (PARTITION BY r.process_id ORDER BY r.row_no) AS block_no,
        lead(r.row_no) OVER (PARTITION BY r.process_id ORDER BY r.row_no) AS next_marker
    FROM r JOIN wide USING (process_id)
    WHERE r.c0 = 'Group'
)
SELECT m.process_id, CAST(m.block_no AS INTEGER) AS block_no, m.group_name,
    a.c0 AS name, b.c1 AS type, c.c1 AS object_id,
    m.row_no AS start_row, CAST(coalesce(m.next_marker - 1, m.last_row) AS INTEGER) AS end_row
FROM m
LEFT JOIN r a ON a.process_id = m.process_id AND a.row_no = m.row_no - 4
LEFT JOIN r b ON b.process_id = m.process_id AND b.row_no = m.row_no - 1
LEFT JOIN r c ON c.process_id = m.process_id AND c.row_no = m.row_no + 1
