WITH refreshed AS (
    SELECT endpoint AS kind, id, doc, batch_date FROM payload_records
    WHERE endpoint IN ('team', 'player') AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, id
        ORDER BY batch_date DESC, response_id DESC,
                 CASE endpoint WHEN 'player' THEN (doc->>'last_match_timestamp')::BIGINT END
                     DESC NULLS LAST,
                 CASE endpoint WHEN 'player' THEN (doc->>'competition_id')::BIGINT END
                     DESC NULLS LAST,
                 record_no DESC
    ) = 1
)
SELECT kind, id, if(kind = 'team', doc->>'name', doc->>'known_as') AS name,
       if(kind = 'team', doc->>'country', doc->>'nationality') AS country,
       CASE kind WHEN 'player' THEN (doc->>'club_team_id')::BIGINT END AS club_team_id,
       batch_date AS refreshed_on
FROM refreshed
UNION ALL
SELECT *, NULL FROM (
    SELECT 'team' AS kind, team_id AS id, name, country, NULL FROM teams
    UNION ALL
    SELECT 'player', player_id, known_as, nationality, club_team_id FROM players
) ANTI JOIN refreshed USING (kind, id)
