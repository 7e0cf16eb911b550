SELECT entry.id, entry.year, nullif(name, '') AS name, nullif(country, '') AS country,
       nullif(league_name, '') AS league_name
FROM (SELECT name, country, league_name, unnest(season) AS entry
    FROM (SELECT DISTINCT * FROM league_docs))
