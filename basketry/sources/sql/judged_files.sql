json_texts AS (
    SELECT file_name AS doc_id, file_text AS text, true AS staged FROM staged_files WHERE ends_with(file_name, '.json')
),
$judged_documents
