$judged_files,
file_verdicts AS (
    SELECT file_name, coalesce(v.verdict, 'ignored') AS verdict, if(v.verdict = 'ok', shape, NULL) AS shape,
           if(v.verdict = 'ok', (SELECT count(*) FROM json_orders o WHERE o.doc_id = file_name), NULL) AS order_count,
           if(v.verdict = 'ok', (SELECT count(*) FROM json_lines l WHERE l.doc_id = file_name), NULL) AS line_count
    FROM staged_files LEFT JOIN verdicts v ON doc_id = file_name
)
