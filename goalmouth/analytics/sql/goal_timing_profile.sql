SELECT competition_id,
       CASE WHEN minute IS NULL THEN 'unknown' WHEN minute <= 15 THEN '0-15'
           WHEN minute <= 30 THEN '16-30'
            WHEN minute <= 45 THEN '31-45' WHEN minute <= 60 THEN '46-60'
                WHEN minute <= 75 THEN '61-75'
            WHEN minute <= 90 THEN '76-90' ELSE '91+' END AS band,
       count(*) AS goals, count(*) FILTER (added > 0) AS stoppage_goals,
       count(*) / sum(count(*)) OVER (PARTITION BY competition_id) AS share
FROM goals
GROUP BY competition_id, band
