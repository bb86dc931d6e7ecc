-- Sheets read with their first row as header, one row per cell of every later row.
WITH r AS (SELECT DISTINCT ON (process_id, row_no) process_id, row_no, cells FROM sheet_cells),
h AS (
    SELECT process_id,
        CASE WHEN len(cells) = 0 THEN cells
             ELSE list_concat([CASE WHEN coalesce(trim(cells[1]), '') = '' THEN 'url' ELSE cells[1] END], cells[2:]) END AS header
    FROM r WHERE row_no = 0
),
b AS (SELECT process_id, row_no, cells, generate_subscripts(cells, 1) AS i FROM r WHERE row_no > 0)
SELECT b.process_id, b.row_no, CAST(b.i AS INTEGER) AS pos, h.header[b.i] AS "column", b.cells[b.i] AS value
FROM b JOIN h USING (process_id)
