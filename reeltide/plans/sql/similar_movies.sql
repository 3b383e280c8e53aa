WITH sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM (SELECT DISTINCT * FROM movie_genre)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.genre_id = b.genre_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size
)
SELECT pairs.movie_id,
       row_number() OVER (
           PARTITION BY pairs.movie_id ORDER BY similarity DESC, popularity DESC NULLS LAST, similar_id
       ) AS list_position,
       similar_id, similarity
FROM pairs LEFT JOIN last_facts ON last_facts.movie_id = similar_id
QUALIFY list_position <= 5
