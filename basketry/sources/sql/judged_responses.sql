json_texts AS (
    SELECT response_id AS doc_id, body AS text, false AS staged FROM api_responses WHERE status_code < 400
),
$judged_documents
