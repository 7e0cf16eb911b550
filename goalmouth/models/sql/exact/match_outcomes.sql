SELECT match_id, ['away', 'draw', 'home'][sign(homegoalcount - awaygoalcount) + 2] AS actual,
       ko_ts >= TIMESTAMP '2022-01-01' AS held_out
FROM played WHERE date_unix IS NOT NULL
