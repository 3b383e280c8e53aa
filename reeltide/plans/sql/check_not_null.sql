SELECT 'movie_raw' AS source_table, id AS raw_id, 0::BIGINT AS entry_no, 'title' AS field_name,
       id IN (SELECT id FROM newest_payloads) AS is_newest
FROM typed_raw WHERE missing_title
UNION ALL
SELECT 'genre_raw', id, entry_no, field, is_newest
FROM (SELECT *, unnest(['id', 'name']) AS field FROM genre_entries)
WHERE coalesce(json_type(entry, '$.' || field), 'NULL') = 'NULL'
