SELECT genre_name, snapshot_date,
       row_number() OVER (
           PARTITION BY genre_name, snapshot_date ORDER BY f.popularity DESC NULLS FIRST, movie_id
       ) AS list_position,
       movie_id, title, popularity::DOUBLE AS popularity
FROM known_facts f JOIN movie_genre_names USING (movie_id)
QUALIFY list_position <= 5
