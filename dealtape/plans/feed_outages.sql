WITH steps AS (
    SELECT feed,
           lag(ingest_ts) OVER (PARTITION BY feed ORDER BY ingest_ts) AS silent_from,
           ingest_ts AS silent_until
    FROM (SELECT DISTINCT feed, ingest_ts FROM queue_messages)
)
SELECT feed,
       silent_from,
       silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (SELECT count(*)
        FROM queue_messages AS m
        WHERE m.feed = steps.feed
          AND m.ingest_ts >= silent_until
          AND m.ingest_ts < silent_until + INTERVAL 60 SECOND) AS backlog
FROM steps
WHERE silent_from::DATE = silent_until::DATE AND silent_until > silent_from + INTERVAL 30 MINUTE
