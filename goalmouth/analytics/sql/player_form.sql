SELECT *, sum(involvements) OVER (career RANGE 2591999 PRECEDING)::BIGINT AS last_30_days,
       date_unix - max(date_unix) OVER (career RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS gap_seconds
FROM (
    SELECT player_id, match_id, date_unix, count(*) AS involvements FROM credits
    WHERE date_unix IS NOT NULL AND extra IS DISTINCT FROM '(OG)'
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY player_id ORDER BY date_unix)
