SELECT m.match_id, side, side_no, player_id, "time", m.status, m.ko_ts
FROM first_matches m LEFT JOIN version_goals USING (record_id)
