SELECT file_id, id,
       (doc->>'competition_id')::BIGINT AS competition_id,
       (doc->>'date_unix')::BIGINT AS date_unix,
       doc->>'status' AS status,
       (doc->>'homeID')::BIGINT AS homeid,
       doc->>'home_name' AS home_name,
       (doc->>'homeGoalCount')::BIGINT AS homegoalcount,
       (doc->>'awayID')::BIGINT AS awayid,
       doc->>'away_name' AS away_name,
       (doc->>'awayGoalCount')::BIGINT AS awaygoalcount,
       (doc->>'totalGoalCount')::BIGINT AS totalgoalcount,
       doc->>'stadium_name' AS stadium_name,
       doc->>'stadium_location' AS stadium_location,
       (doc->>'attendance')::BIGINT AS attendance,
       (doc->>'team_a_xg')::DOUBLE AS team_a_xg,
       (doc->>'team_b_xg')::DOUBLE AS team_b_xg,
       from_json(doc->>'team_a_goal_details',
           '[{"player_id": "BIGINT", "assist_player_id": "BIGINT",
           "time": "VARCHAR", "extra": "VARCHAR", "type": "VARCHAR"}]') AS team_a_goal_details,
       from_json(doc->>'team_b_goal_details',
           '[{"player_id": "BIGINT", "assist_player_id": "BIGINT",
           "time": "VARCHAR", "extra": "VARCHAR", "type": "VARCHAR"}]') AS team_b_goal_details
FROM file_records
WHERE folder = 'matches'
