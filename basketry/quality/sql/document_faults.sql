WITH json_texts AS (
    SELECT response_id::VARCHAR AS doc_id, body AS text, false AS staged FROM api_responses WHERE status_code < 400
    UNION ALL SELECT file_name, file_text, true FROM staged_files WHERE ends_with(file_name, '.json')
),
$judged_documents
SELECT if(staged, 'staged_file', 'response') AS source, doc_id AS document, order_pos::INT AS order_pos,
       nullif(line_pos, 0)::INT AS line_pos, field AS field_name,
       CASE WHEN whole IS NULL AND gap IS NULL AND text IS NULL THEN 'bad_value'
            WHEN whole NOT BETWEEN 0 AND if(kind = 'narrow', 255, 4294967295) THEN 'out_of_range' END AS fault
FROM readings JOIN records USING (doc_id, order_pos, line_pos) JOIN verdicts USING (doc_id)
WHERE counts AND verdict <> 'malformed' AND fault IS NOT NULL
