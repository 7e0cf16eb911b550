SELECT DISTINCT date_unix, ko_ts, hour(ko_ts)::INT AS hour, day(ko_ts)::INT AS day,
       week(ko_ts)::INT AS week, month(ko_ts)::INT AS month, year(ko_ts)::INT AS year,
       (dayofweek(ko_ts) + 1)::INT AS weekday
FROM matches
WHERE date_unix IS NOT NULL
