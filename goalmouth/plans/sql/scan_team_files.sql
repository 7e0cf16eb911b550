SELECT file_id, id, doc->>'name' AS name, doc->>'english_name' AS english_name,
       doc->>'country' AS country, doc->>'continent' AS continent, doc->>'founded' AS founded
FROM file_records
WHERE folder = 'teams'
