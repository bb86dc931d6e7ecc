-- The store after merging every save in order: descriptions inserted by their first save only.
WITH entries AS (
    SELECT s.save_id, s.saved_at, e.pos, j.key AS description, j.value AS payload, j.id AS mpos
    FROM payload_saves s,
        LATERAL (SELECT unnest(json_extract(s.body, '$[*]')) AS entry, generate_subscripts(json_extract(s.body, '$[*]'), 1) AS pos) e,
        LATERAL json_each(e.entry) j
    WHERE CASE WHEN json_valid(s.body) THEN json_type(s.body) = 'ARRAY' ELSE false END
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY description ORDER BY saved_at, save_id, pos, mpos) AS rn,
        count(*) OVER (PARTITION BY description) AS n
    FROM entries
),
store AS (SELECT description, payload, save_id, n FROM ranked WHERE rn = 1)
SELECT description, save_id, payload->>'$.fields.summary' AS summary FROM store
