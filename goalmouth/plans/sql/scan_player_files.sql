SELECT file_id, id, doc->>'first_name' AS first_name, doc->>'last_name' AS last_name,
       (doc->>'age')::BIGINT AS age, (doc->>'club_team_id')::BIGINT AS club_team_id,
       doc->>'height' AS height, doc->>'weight' AS weight, doc->>'position' AS position,
       doc->>'nationality' AS nationality, doc->>'known_as' AS known_as,
       (doc->>'competition_id')::BIGINT AS competition_id,
       (doc->>'last_match_timestamp')::BIGINT AS last_match_timestamp
FROM file_records
WHERE folder = 'players'
