SELECT * FROM (
    SELECT match_id, unnest(['home', 'away', 'total']) AS rule, competition_id,
           unnest([homegoalcount, awaygoalcount, totalgoalcount]) AS stated,
           unnest([home_listed, away_listed, homegoalcount + awaygoalcount]) AS found
    FROM matches
)
WHERE stated IS NULL OR found IS NULL OR stated <> found
