SELECT l.batch_date, l.id AS match_id, listed_at, min(f.fetched_at) AS detail_at,
       count(f.id) = 0 AS overdue
FROM (SELECT batch_date, id, min(fetched_at) AS listed_at FROM listed_matches GROUP BY ALL) l
LEFT JOIN fetched_matches f
    ON f.id = l.id AND f.fetched_at BETWEEN listed_at AND listed_at + INTERVAL 1 HOUR
GROUP BY ALL
