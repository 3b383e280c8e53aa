SELECT year(release_date) // 10 * 10 AS decade,
       row_number() OVER (
           PARTITION BY decade ORDER BY f.vote_average DESC, f.vote_count DESC NULLS LAST, movie_id
       ) AS list_position,
       movie_id, title, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count
FROM last_facts f JOIN movie USING (movie_id)
WHERE release_date IS NOT NULL AND f.vote_average IS NOT NULL
QUALIFY list_position <= 5
