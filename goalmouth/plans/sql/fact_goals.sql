SELECT match_id, competition_id, homeid, awayid, date_unix, assist_player_id, extra, player_id,
       "time", match_id * 1000 + goal_no AS goal_id, goal_no, side, team_id, minute, added
FROM goals
