WITH leaders AS (
    SELECT strftime(ko_ts, '%Y-%m') AS month, team_id, credited, count(*) AS involvements
    FROM (
        SELECT ko_ts, team_id, unnest([player_id, assist_player_id]) AS credited
        FROM goals WHERE match_id IN (SELECT match_id FROM played)
    )
    WHERE credited <> -1
    GROUP BY month, team_id, credited
    QUALIFY row_number() OVER (PARTITION BY month, team_id ORDER BY involvements DESC, credited) = 1
),
totals AS (
    SELECT strftime(ko_ts, '%Y-%m') AS month, team_id, count(*) AS played,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
           sum(earned)::BIGINT AS points
    FROM results WHERE date_unix IS NOT NULL
    GROUP BY ALL
)
SELECT month, team_id, t.name AS team_name, played, goals_for, goals_against, points,
       credited AS top_player_id, p.known_as AS top_player_name,
       coalesce(involvements, 0) AS top_involvements
FROM totals
LEFT JOIN leaders USING (month, team_id)
LEFT JOIN teams t USING (team_id)
LEFT JOIN players p ON p.player_id = credited
