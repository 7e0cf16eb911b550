SELECT match_id, home_name, homegoalcount, awaygoalcount, away_name, stadium_name, ko_ts
FROM matches
WHERE date_unix IS NOT NULL
