SELECT team_id AS low_team_id, opponent_id AS high_team_id, count(*) AS meetings,
       count(*) FILTER (earned = 3) AS low_wins, count(*) FILTER (earned = 1) AS draws,
       count(*) FILTER (earned = 0) AS high_wins, sum(scored)::BIGINT AS low_goals,
       sum(conceded)::BIGINT AS high_goals,
       first(match_id ORDER BY date_unix DESC NULLS LAST, match_id DESC) AS last_match_id
FROM results
WHERE team_id < opponent_id
GROUP BY ALL
