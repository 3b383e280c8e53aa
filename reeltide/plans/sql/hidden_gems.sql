SELECT movie_id, title, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count
FROM last_facts f JOIN movie USING (movie_id) WHERE vote_count_quartile = 1 AND f.vote_average >= 7
