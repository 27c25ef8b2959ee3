WITH last_entries AS (
    SELECT message_id, entry.entry_name AS name, entry.text_value, entry.bytes_value
    FROM (
        SELECT message_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM map_messages
    )
    QUALIFY row_number() OVER (PARTITION BY message_id, name ORDER BY place DESC) = 1
)
SELECT message_id,
       max(text_value) FILTER (name = 'guid') AS guid,
       max(text_value) FILTER (name = 'filename') AS filename,
       max(text_value) FILTER (name = 'type') AS payload_type,
       coalesce(starts_with(payload_type, 'COMP_'), false) AS compressed,
       CASE WHEN compressed THEN max(bytes_value) FILTER (name = 'raw_message')
            ELSE encode(max(text_value) FILTER (name = 'raw_message'))
       END AS raw_message,
       max(text_value) FILTER (name = 'effective_date') AS effective_date,
       max(text_value) FILTER (name = 'termination_date') AS termination_date
FROM map_messages
LEFT JOIN last_entries USING (message_id)
GROUP BY message_id
