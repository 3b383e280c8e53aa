SELECT movie_id, genre_id, genre_name,
       (SELECT max(r.pulled_at) FROM typed_raw r
        WHERE r.movie_id = link.movie_id AND list_contains(r.genre_ids, link.genre_id)) AS last_listed_at
FROM movie_genre link JOIN newest_payloads USING (movie_id) LEFT JOIN genre USING (genre_id)
WHERE NOT list_contains(genre_ids, genre_id)
