SELECT match_id, competition_id, totalgoalcount,
       home_name || ' ' || homegoalcount || '-' || awaygoalcount || ' ' || away_name AS scoreline
FROM matches
WHERE totalgoalcount >= 3
