WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS total FROM file_values
    WHERE json_type(doc) = 'OBJECT'
)
SELECT folder, field,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS documents, count(*) / max(total) AS share,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (
    SELECT *, json_type(doc, '/' || field) AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS field FROM objects)
)
GROUP BY ALL
