SELECT movie_id, snapshot_date, id AS raw_id,
       popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count
FROM readings
