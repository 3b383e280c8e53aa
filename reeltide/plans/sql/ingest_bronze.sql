SELECT batch_no, page_number::BIGINT AS page_number, entry_no, id, movie_id, source_endpoint,
       entry::VARCHAR AS raw_payload, pulled_at
FROM landed_entries WHERE is_loadable
