-- Every file version with its header as written, its column names, and whether those collide.
SELECT
    path,
    batch_no,
    fields AS header,
    list_transform(fields, lambda name: replace(replace(lower(name), ' ', '_'), '-', '_')) AS names,
    coalesce(list_unique(names) < len(names), false) AS refused
FROM landing_files LEFT JOIN (SELECT * FROM csv_lines WHERE line_no = 1) USING (path, batch_no)
