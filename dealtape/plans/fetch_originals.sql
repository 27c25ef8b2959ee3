WITH entries AS (
    SELECT split_part(file_path, '/', 3) AS stream_name,
           regexp_replace(file_path[length(stream_name) + 9:], '\(\d{1,9}\)$', '') AS doc_id,
           file_path,
           file_text
    FROM archive_files
    WHERE regexp_matches(file_path, '^/input/(FIX|XML_TXT)/')
)
SELECT case_id, stream_name, doc_id, file_path, file_path IS NOT NULL AS found, file_text
FROM (SELECT DISTINCT case_id, stream_name, doc_id FROM fetch_requests)
LEFT JOIN entries USING (stream_name, doc_id)
