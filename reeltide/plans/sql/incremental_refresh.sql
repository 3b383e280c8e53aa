SELECT movie_id, snapshot_date,
       popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count,
       m.title, m.release_date, m.poster_path
FROM readings JOIN accepted_movies m USING (movie_id) WHERE NOT misfit_measure
