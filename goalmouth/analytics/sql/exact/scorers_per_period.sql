SELECT period, count(*), count(DISTINCT player_id)
FROM (
    SELECT player_id, unnest([strftime(ko_ts, '%Y-%m'), strftime(ko_ts, '%Y'), 'all']) AS period
    FROM goals WHERE player_id <> -1 AND date_unix IS NOT NULL
)
GROUP BY period
