-- Odd steps fit attack and even steps defence.
WITH RECURSIVE scaled AS MATERIALIZED (
    SELECT team_id, opponent_id, scored, conceded, nullif(avg(scored) OVER (), 0) AS mean
    FROM results
),
fits(step, team_id, matches, strength) AS (
    SELECT 0, team_id, count(*), 1::DOUBLE FROM scaled GROUP BY team_id
    UNION ALL
    SELECT step + 1, s.team_id, count(*),
           coalesce((sum(if(step % 2 = 0, scored, conceded)) / max(mean) + 1) / (1 + sum(strength)),
               1)
    FROM scaled s JOIN fits ON fits.team_id = s.opponent_id
    WHERE step < 20
    GROUP BY step, s.team_id
)
SELECT team_id, matches, max(strength) FILTER (step = 19) AS attack,
       max(strength) FILTER (step = 20) AS defence
FROM fits
GROUP BY ALL
