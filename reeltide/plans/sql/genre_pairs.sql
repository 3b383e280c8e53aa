WITH sized AS (SELECT *, count(*) OVER (PARTITION BY genre_name) AS size FROM movie_genre_names)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS movie_count,
       count(*) * (SELECT count(DISTINCT movie_id) FROM sized) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY genre_a, genre_b, a.size, b.size
