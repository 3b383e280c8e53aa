SELECT snapshot_date,
       row_number() OVER (
           PARTITION BY snapshot_date ORDER BY r.popularity DESC NULLS FIRST, movie_id
       ) AS list_position,
       movie_id, title, popularity::DOUBLE AS popularity
FROM readings r QUALIFY list_position <= 5
