SELECT player_id, first_name, last_name, age, club_team_id,
       CASE WHEN regexp_full_match(height, ' *[0-9]{1,9} *') THEN height::INT END AS height,
       CASE WHEN regexp_full_match(weight, ' *[0-9]{1,9} *') THEN weight::INT END AS weight,
       position, nationality, known_as
FROM players
