-- Title, file name and tree group of every stored page with a pageTitle heading.
WITH t AS (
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
)
SELECT page_id, url, title, filename, tree FROM pf
