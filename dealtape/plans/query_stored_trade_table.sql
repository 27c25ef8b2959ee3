SELECT nullif(p[2], 'null') AS source_id,
       p[3] AS content_type,
       count(*) AS records,
       count(DISTINCT nullif(p[4], 'null')) AS trades,
       count(*) FILTER (len(p) = 5) AS with_payload
FROM (SELECT string_split(line_text, ',') AS p FROM table_lines WHERE folder = 'HIVE_XMLTXT')
WHERE len(p) IN (4, 5) AND p[3] IN ('RAW', 'XML')
GROUP BY ALL
