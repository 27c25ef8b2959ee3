SELECT file_path,
       split_part(file_path, '/', 3) AS stream,
       regexp_replace(file_path[length(stream) + 9:], '\(\d{1,9}\)$', '') AS id,
       try_cast(regexp_extract(file_path, '\((\d{1,9})\)$', 1) AS INTEGER) AS copy_no,
       modified_ts,
       CASE WHEN stream = 'XML_TXT'
            THEN regexp_extract(file_text, '(?s)^<\?xml version="1\.0" \?>\n<message>.*?</message>')
            ELSE ''
       END AS xml_form,
       file_text[length(xml_form) + 1:] AS payload
FROM archive_files
WHERE regexp_matches(file_path, '^/input/(FIX|XML_TXT)/')
