SELECT match_id, player_id, date_unix, count(*) AS goals,
       count(*) FILTER (extra = '(PG)') AS penalties,
       min(minute) AS first_minute, max(minute) AS last_minute
FROM goals
WHERE player_id <> -1 AND extra IS DISTINCT FROM '(OG)'
GROUP BY ALL
HAVING count(*) >= 3
