-- Doubling every separator lets neighbouring occurrences each have one of their own.
WITH spaced AS (
    SELECT file_path,
           '.' || regexp_replace(
               translate(file_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^a-z0-9]', '\0\0', 'g') || '.' AS text,
           unnest(['dispute', 'unwind', 'margin call']) AS term
    FROM archive_files
)
SELECT file_path,
       term,
       len(regexp_extract_all(text, '[^a-z0-9]' || replace(term, ' ', '  ') || '[^a-z0-9]'))
           AS occurrences
FROM spaced
WHERE occurrences > 0
