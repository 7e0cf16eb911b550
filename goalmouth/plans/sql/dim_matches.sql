SELECT match_id, homeid, home_name, homegoalcount, awayid, away_name, awaygoalcount, competition_id,
       date_unix, totalgoalcount, stadium_location, stadium_name, attendance, team_a_xg, team_b_xg,
       status
FROM matches
