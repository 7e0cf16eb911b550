SELECT match_day, count(*) AS matches, count(*) FILTER (delay <= 0) AS on_time,
       count(*) FILTER (delay > 0) AS late,
       max(delay // 1000000) FILTER (delay > 0) AS max_delay_seconds
FROM (
    SELECT ko_ts::DATE AS match_day, arrival - epoch_us(ko_ts::DATE + INTERVAL 31 HOUR) AS delay
    FROM matches
    JOIN (
        SELECT match_id, min(epoch_us(landed_at)) AS arrival FROM versions
        WHERE status = 'complete' GROUP BY ALL
    ) USING (match_id)
    WHERE status = 'complete' AND date_unix IS NOT NULL
)
GROUP BY ALL
