SELECT table_name, column_name, target, count(*) AS linked_rows,
       count(*) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS orphan_keys
FROM (
    SELECT 'goals', 'match_id', 'matches', match_id, true FROM goals
    UNION ALL SELECT 'goals', 'date_unix', 'time', date_unix, true FROM goals
    UNION ALL SELECT 'goals', 'homeid', 'teams', homeid, homeid IN (SELECT team_id FROM teams)
        FROM goals
    UNION ALL SELECT 'goals', 'awayid', 'teams', awayid, awayid IN (SELECT team_id FROM teams)
        FROM goals
    UNION ALL SELECT 'goals', if(role = 'goal', 'player_id', 'assist_player_id'), 'players',
                     player_id, player_id IN (SELECT player_id FROM players) FROM credits
    UNION ALL SELECT 'matches', 'date_unix', 'time', date_unix, true FROM matches
    UNION ALL SELECT 'matches', 'homeid', 'teams', homeid, homeid IN (SELECT team_id FROM teams)
        FROM matches
    UNION ALL SELECT 'matches', 'awayid', 'teams', awayid, awayid IN (SELECT team_id FROM teams)
        FROM matches
    UNION ALL SELECT 'players', 'club_team_id', 'teams', club_team_id,
                     club_team_id IN (SELECT team_id FROM teams) FROM players
) links(table_name, column_name, target, key, found)
WHERE key <> -1
GROUP BY ALL
