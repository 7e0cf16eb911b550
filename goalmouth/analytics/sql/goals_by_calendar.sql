SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year'
            WHEN day IS NULL THEN 'month' ELSE 'day' END AS level,
       year, month, day, count(*) AS matches, sum(home_listed + away_listed)::BIGINT AS goals,
       sum(home_listed)::BIGINT AS home_goals, avg(home_listed + away_listed) AS goals_per_match
FROM (
    SELECT *, year(ko_ts)::INT AS year, month(ko_ts)::INT AS month, day(ko_ts)::INT AS day
    FROM matches WHERE status = 'complete' AND date_unix IS NOT NULL
)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
