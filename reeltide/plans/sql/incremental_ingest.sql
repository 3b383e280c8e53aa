SELECT batch_no, page_number::BIGINT AS page_number, entry_no, row_number() OVER (ORDER BY e.id) AS id, movie_id,
       entry::VARCHAR AS raw_payload, pulled_at
FROM landed_entries e WHERE is_loadable
