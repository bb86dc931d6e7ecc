-- New registry rows for process URLs found in search pages and not yet catalogued.
WITH ids AS (
    SELECT page_id, list_filter(regexp_extract_all(html, '<div[^>]*data-item-id="([^"]*)"', 1),
                                lambda i: starts_with(i, 'c.process')) AS ids
    FROM catalog_pages
),
cand AS (
    SELECT page_id, pos, 'https://models.portal.example/#/item/' || item_id AS url
    FROM (SELECT page_id, unnest(ids) AS item_id, generate_subscripts(ids, 1) AS pos FROM ids)
),
firsts AS (
    SELECT url, page_id, pos FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id, pos) AS rn FROM cand
    ) WHERE rn = 1 AND url NOT IN (SELECT url FROM process_registry)
),
t AS (
    SELECT page_id, url, html, regexp_extract(html, '<h1 class="pageTitle">(.*?)</h1>', 1) AS raw
    FROM catalog_pages WHERE regexp_matches(html, '<h1 class="pageTitle">')
),
f AS (
    SELECT page_id, url,
        replace(replace(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS title,
        list_filter(regexp_extract_all(html, '<span class="[^"]*\bactive\b[^"]*">([^<]*)</span>', 1),
                    lambda s: regexp_matches(s, '^\p{Lu}\.')) AS named
    FROM t
),
pf AS (
    SELECT page_id, url, title,
        regexp_replace(title, '[^A-Za-z0-9_ ]', '', 'g') || '.xls' AS filename,
        CASE WHEN len(named) > 0 THEN replace(named[-1], '/', '') ELSE 'other' END AS tree
    FROM f
),
page AS (
    SELECT url, filename, tree FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY page_id) AS rn FROM pf
    ) WHERE rn = 1
),
rows AS (
    SELECT firsts.url, page.filename, page.tree, row_number() OVER (ORDER BY firsts.page_id, firsts.pos) AS rank
    FROM firsts JOIN page USING (url)
)
SELECT CAST((SELECT coalesce(max(seq), 0) FROM process_registry) + rank AS BIGINT) AS seq, url, filename,
    CAST(NULL AS VARCHAR) AS issue_key,
    CASE WHEN filename IN (SELECT filename FROM process_registry WHERE filename IS NOT NULL)
           OR EXISTS (SELECT 1 FROM rows r2 WHERE r2.filename = rows.filename AND r2.rank < rows.rank)
         THEN NULL ELSE 'downloads/' || filename END AS path,
    tree
FROM rows
