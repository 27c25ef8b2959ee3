WITH split AS (
    SELECT line_id,
           string_split(line_text, ',') AS pieces,
           len(pieces) = 8 OR (len(pieces) = 9 AND starts_with(pieces[9], '8=FIX')) AS sound
    FROM table_lines
    WHERE folder = 'HIVE_FIX'
),
checked AS (
    SELECT line_id, sound, CASE WHEN sound THEN pieces END AS p FROM split
),
timed AS (
    SELECT *,
           list_transform(p[4:5], lambda t:
               CASE WHEN regexp_full_match(t, '\d{8}-([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                         AND NOT starts_with(t, '0000')
                    THEN try_cast(t[1:4] || '-' || t[5:6] || '-' || t[7:8] || ' ' || t[10:] AS TIMESTAMP)
               END) AS times
    FROM checked
)
SELECT line_id,
       sound,
       nullif(p[1], 'null') AS id,
       p[2] AS tag35,
       p[3] AS tag49,
       times[1] AS sending_time,
       times[2] AS transact_time,
       CASE WHEN regexp_full_match(p[6], '\d{8}') AND NOT starts_with(p[6], '0000')
            THEN try_strptime(p[6], '%Y%m%d')::DATE
       END AS trade_date,
       p[7] AS tag600,
       p[8] AS tag609,
       p[9] AS raw
FROM timed
