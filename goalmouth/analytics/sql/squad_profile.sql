SELECT club_team_id AS team_id, name, count(*) AS players, avg(age) FILTER (age > 0) AS mean_age,
       avg(nullif(try_cast(regexp_extract(height, '^ *([0-9]{1,9}) *$', 1) AS INT), 0))
           AS mean_height,
       avg(nullif(try_cast(regexp_extract(weight, '^ *([0-9]{1,9}) *$', 1) AS INT), 0))
           AS mean_weight,
       CASE WHEN country IS NOT NULL THEN count(*) FILTER (nationality <> country) END
           AS foreign_players
FROM players LEFT JOIN teams ON teams.team_id = club_team_id
WHERE club_team_id <> -1
GROUP BY club_team_id, name, country
