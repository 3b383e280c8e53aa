SELECT batch_no, page_number::BIGINT AS page_number, entry_no, e.pulled_at, e.movie_id, title, release_date,
       popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count
FROM landed_entries e JOIN typed_objects USING (id)
