SELECT competition_id, team_id, player AS player_id, count(*) AS involved, team_goals,
       count(*) / team_goals AS share
FROM (
    SELECT *, unnest(list_distinct([player_id, assist_player_id])) AS player
    FROM (SELECT *, count(*) OVER (PARTITION BY competition_id, team_id) AS team_goals FROM goals)
)
WHERE competition_id IS NOT NULL AND team_id IS NOT NULL AND player <> -1
  AND extra IS DISTINCT FROM '(OG)'
GROUP BY competition_id, team_id, player, team_goals
