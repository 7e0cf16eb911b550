SELECT match_id, date_unix, status, home_name || ' vs ' || away_name AS fixture
FROM matches
WHERE competition_id = 1625
