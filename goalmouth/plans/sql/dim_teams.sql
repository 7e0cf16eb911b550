SELECT team_id, name, english_name, country, continent,
       CASE WHEN regexp_full_match(founded, ' *[0-9]{1,9} *') THEN founded::INT END AS founded
FROM teams
