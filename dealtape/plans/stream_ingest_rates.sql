SELECT feed,
       date_trunc('minute', ingest_ts) AS minute_start,
       count(*) AS messages,
       coalesce(sum(octet_length(raw_message)), 0)::BIGINT AS stored_bytes,
       count(*) / 60 AS per_second
FROM queue_messages
GROUP BY ALL
