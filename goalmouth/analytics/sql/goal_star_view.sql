SELECT match_id, side, side_no, "time",
       CASE WHEN extra IS NULL THEN 'regular' WHEN extra = '(PG)' THEN 'penalty'
            WHEN extra = '(OG)' THEN 'own_goal' ELSE 'other' END AS kind,
       ko_ts, stadium_name, s.known_as AS scorer_name, p.known_as AS assist_name,
       h.name AS home_team, a.name AS away_team
FROM goals g
LEFT JOIN players s ON s.player_id = nullif(g.player_id, -1)
LEFT JOIN players p ON p.player_id = nullif(g.assist_player_id, -1)
LEFT JOIN teams h ON h.team_id = g.homeid
LEFT JOIN teams a ON a.team_id = g.awayid
