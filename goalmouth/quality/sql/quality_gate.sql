SELECT table_name, observed, minimum::BIGINT AS minimum, observed >= minimum AS passed
FROM (
    SELECT 'matches' AS table_name, count(*) AS observed, 1 AS minimum FROM matches
    UNION ALL SELECT 'goals', count(*), 1 FROM goals
    UNION ALL SELECT 'time', count(DISTINCT date_unix), 0 FROM matches
    UNION ALL SELECT 'teams', count(*), 0 FROM teams
    UNION ALL SELECT 'players', count(*), 0 FROM players
)
