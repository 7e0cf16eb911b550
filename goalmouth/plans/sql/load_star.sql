WITH chosen AS (
    SELECT folder, id, doc FROM file_records
    QUALIFY row_number() OVER (
        PARTITION BY folder, id
        ORDER BY CASE folder WHEN 'players' THEN (doc->>'last_match_timestamp')::BIGINT END
            DESC NULLS LAST,
                 CASE folder WHEN 'players' THEN (doc->>'competition_id')::BIGINT END
                     DESC NULLS LAST,
                 file_id DESC, record_no DESC
    ) = 1
),
scored AS (
    SELECT g.id, count(*) AS goals, count(p.id) AS known_goals,
           count(DISTINCT p.doc->>'club_team_id') AS scorer_clubs
    FROM (
        SELECT id, unnest(json_extract(doc, '$.team_a_goal_details[*]')
                          || json_extract(doc, '$.team_b_goal_details[*]')) AS goal
        FROM chosen WHERE folder = 'matches'
    ) g
    LEFT JOIN chosen p ON p.folder = 'players' AND p.id = (g.goal->>'player_id')::BIGINT
    GROUP BY g.id
)
SELECT m.id AS match_id, make_timestamp((m.doc->>'date_unix')::BIGINT * 1000000) AS ko_ts,
       h.doc->>'name' AS home_team, a.doc->>'name' AS away_team, coalesce(s.goals, 0) AS goals,
       coalesce(known_goals, 0) AS known_goals, coalesce(scorer_clubs, 0) AS scorer_clubs
FROM chosen m
LEFT JOIN chosen h ON h.folder = 'teams' AND h.id = (m.doc->>'homeID')::BIGINT
LEFT JOIN chosen a ON a.folder = 'teams' AND a.id = (m.doc->>'awayID')::BIGINT
LEFT JOIN scored s ON s.id = m.id
WHERE m.folder = 'matches'
