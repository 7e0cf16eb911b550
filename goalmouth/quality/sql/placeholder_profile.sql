WITH profiled(table_name, column_name, placeholder) AS (VALUES
    ('matches', 'attendance', '-1'), ('matches', 'team_a_xg', '0.0'),
    ('matches', 'team_b_xg', '0.0'),
    ('matches', 'stadium_name', ''), ('matches', 'stadium_location', ''),
    ('goals', 'player_id', '-1'), ('goals', 'assist_player_id', '-1'), ('goals', 'time', ''),
    ('players', 'age', '0'), ('players', 'club_team_id', '-1'), ('players', 'height', '0'),
    ('players', 'weight', '0'), ('players', 'position', '')
),
cells AS (
    SELECT unnest(['attendance', 'team_a_xg', 'team_b_xg', 'stadium_name', 'stadium_location'])
        AS name,
           unnest([attendance::VARCHAR, team_a_xg::VARCHAR, team_b_xg::VARCHAR, stadium_name,
                   stadium_location]) AS value
    FROM matches
    UNION ALL
    SELECT unnest(['player_id', 'assist_player_id', 'time']),
           unnest([player_id::VARCHAR, assist_player_id::VARCHAR, "time"])
    FROM goals
    UNION ALL
    SELECT unnest(['age', 'club_team_id', 'height', 'weight', 'position']),
           unnest([age::VARCHAR, club_team_id::VARCHAR, height, weight, position])
    FROM players
)
SELECT table_name, column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
       count(*) FILTER (value = placeholder) AS placeholders,
       count(DISTINCT nullif(value, placeholder)) AS distinct_values
FROM profiled LEFT JOIN cells ON name = column_name
GROUP BY ALL
