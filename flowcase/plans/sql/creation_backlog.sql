-- Registry rows, rows with an issue key, and rows still waiting for a test case.
SELECT count(*) AS total,
    count(*) FILTER (WHERE issue_key IS NOT NULL AND issue_key <> '') AS with_key,
    count(*) - count(*) FILTER (WHERE issue_key IS NOT NULL AND issue_key <> '') AS remaining
FROM process_registry
