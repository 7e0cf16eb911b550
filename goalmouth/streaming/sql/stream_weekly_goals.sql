SELECT competition_id, date_trunc('week', ko_ts)::DATE AS week_start,
       count(*) FILTER (NOT late) AS matches,
       coalesce(sum(totalgoalcount) FILTER (NOT late AND totalgoalcount > 0), 0)::BIGINT AS goals,
       count(*) FILTER (late) AS late_matches
FROM (
    SELECT *, epoch_us(landed_at) > epoch_us(ko_ts + INTERVAL 7 DAY) AS late FROM versions
    WHERE status = 'complete' AND date_unix IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, record_id) = 1
)
GROUP BY ALL
