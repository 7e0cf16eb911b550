SELECT (dayofweek(ko_ts) + 1)::INT AS weekday, hour(ko_ts)::INT AS hour, count(*) AS matches,
       count(DISTINCT competition_id) AS competitions,
       avg(totalgoalcount) FILTER (totalgoalcount >= 0) AS mean_goals,
       avg(attendance) FILTER (attendance >= 0) AS mean_attendance
FROM matches
WHERE status = 'complete' AND date_unix IS NOT NULL
GROUP BY ALL
