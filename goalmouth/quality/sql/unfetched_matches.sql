SELECT l.batch_date, l.id AS match_id,
       (SELECT count(*) FROM api_responses r
        WHERE endpoint = 'match' AND r.batch_date = l.batch_date AND request_key = l.id::VARCHAR)
            AS attempts,
       min(f.batch_date) FILTER (f.batch_date > l.batch_date) AS recovered_on,
       count(f.id) = 0 AS never_fetched
FROM listed_matches l LEFT JOIN fetched_matches f ON f.id = l.id
GROUP BY l.batch_date, l.id
HAVING count(*) FILTER (f.batch_date = l.batch_date) = 0
