SELECT message_id,
       feed,
       sha256(body_text) AS guid,
       'XML' AS payload_type,
       encode(body_text) AS raw_message,
       NULL::VARCHAR AS effective_date,
       NULL::VARCHAR AS termination_date
FROM text_messages
