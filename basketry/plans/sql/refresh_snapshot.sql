WITH $refreshed_tables
SELECT * EXCLUDE (fetched_at), TIMESTAMP '2025-03-05' AS ingested_at FROM both_tables
