SELECT match_id, record_id, status, date_unix, homegoalcount, awaygoalcount,
       home_listed AS home_goal_rows, away_listed AS away_goal_rows
FROM matches
