SELECT request_key::BIGINT AS competition_id, id AS player_id, doc->>'known_as' AS known_as,
       doc->>'position' AS position, (doc->>'club_team_id')::BIGINT AS club_team_id, page,
       id IN (SELECT player_id FROM players) AS has_profile
FROM payload_records
WHERE endpoint = 'league-players' AND shape = 'ARRAY' AND id IS NOT NULL
  AND regexp_full_match(request_key, '[0-9]{1,18}')
QUALIFY row_number() OVER (
    PARTITION BY request_key::BIGINT, id ORDER BY response_id DESC, record_no DESC
) = 1
