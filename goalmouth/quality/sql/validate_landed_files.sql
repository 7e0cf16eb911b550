SELECT file_id, path, verdict, coalesce(found, 0)::INT AS records,
       coalesce(max(file_id) FILTER (verdict = 'ok') OVER (PARTITION BY path) > file_id, false)
           AS superseded
FROM (
    SELECT *, CASE
        WHEN NOT regexp_full_match(path, '(matches|teams|players)/[^/]*\.json') THEN 'ignored'
        WHEN regexp_full_match(coalesce(content, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN NOT json_valid(content) THEN 'malformed'
        WHEN found IS NULL THEN 'no_records'
        ELSE 'ok' END AS verdict
    FROM landed_files
    LEFT JOIN (SELECT file_id, count(*) AS found FROM file_records GROUP BY ALL) USING (file_id)
)
