-- The unquoted fields of every non-empty line of every file version; line 1 is the header.
WITH files AS (
    SELECT path, batch_no, list_filter(
        regexp_extract_all(
            ltrim(content, chr(65279)), '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,(?:"(?:[^"]|"")*"|[^,\r\n]*))*'
        ),
        lambda line: line <> ''
    ) AS lines
    FROM landing_files
)
SELECT path, batch_no, line_no, list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
) AS fields
FROM (SELECT path, batch_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
