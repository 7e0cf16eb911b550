WITH entries AS (
    SELECT entry.id AS competition_id, league_name, country, entry.year
    FROM (SELECT *, unnest(season) AS entry, generate_subscripts(season, 1) AS entry_no
        FROM league_docs)
    QUALIFY row_number() OVER (PARTITION BY entry.id ORDER BY record_id DESC, entry_no DESC) = 1
)
SELECT competition_id, league_name, country, year, count(*) AS matches,
       len(list_distinct(list(homeid) || list(awayid))) AS teams,
       count(*) FILTER (homegoalcount > awaygoalcount) AS home_wins,
       count(*) FILTER (homegoalcount = awaygoalcount) AS draws,
       count(*) FILTER (homegoalcount < awaygoalcount) AS away_wins,
       count(*) FILTER (homegoalcount + awaygoalcount >= 3) AS high_scoring,
       avg(homegoalcount + awaygoalcount) AS goals_per_match
FROM played LEFT JOIN entries USING (competition_id)
WHERE competition_id IS NOT NULL
GROUP BY ALL
