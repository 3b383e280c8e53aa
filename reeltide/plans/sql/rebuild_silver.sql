SELECT movie_id, snapshot_date,
       popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count,
       m.title, m.release_date, coalesce(names, []) AS genres
FROM readings JOIN accepted_movies m USING (movie_id)
LEFT JOIN (
    SELECT movie_id, list_sort(list(genre_name)) AS names
    FROM offered_links JOIN accepted_genres USING (genre_id) GROUP BY movie_id
) USING (movie_id)
WHERE NOT misfit_measure
