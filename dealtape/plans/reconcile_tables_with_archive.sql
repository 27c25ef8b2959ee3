WITH tabled AS (
    SELECT CASE folder WHEN 'HIVE_FIX' THEN 'FIX' ELSE 'XML_TXT' END AS stream,
           split_part(line_text, ',', 1) AS id,
           count(*) AS lines
    FROM table_lines
    WHERE folder IN ('HIVE_FIX', 'HIVE_XMLTXT') AND line_text <> ''
    GROUP BY ALL
),
archived AS (
    SELECT split_part(file_path, '/', 3) AS stream,
           regexp_replace(regexp_replace(file_path, '^/input/[A-Z_]+/', ''), '\(\d{1,9}\)$', '') AS id,
           count(*) AS files
    FROM archive_files
    WHERE regexp_matches(file_path, '^/input/(FIX|XML_TXT)/')
    GROUP BY ALL
)
SELECT stream,
       id,
       coalesce(lines, 0) AS table_rows,
       coalesce(files, 0) AS archive_rows,
       CASE WHEN files IS NULL THEN 'not_archived'
            WHEN lines IS NULL THEN 'not_in_table'
            ELSE 'count_differs'
       END AS status
FROM tabled
FULL JOIN archived USING (stream, id)
WHERE lines IS DISTINCT FROM files
