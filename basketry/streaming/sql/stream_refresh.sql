WITH $refreshed_tables
SELECT * EXCLUDE (fetched_at), fetched_at AS ingested_at FROM both_tables
WHERE fetched_at = (SELECT max(fetched_at) FROM api_responses JOIN verdicts ON doc_id = response_id
WHERE verdict = 'ok')
