WITH steps AS (
    SELECT *, date_no - lag(date_no) OVER history AS since, lead(date_no) OVER history - date_no AS until
    FROM numbered_facts WINDOW history AS (PARTITION BY movie_id ORDER BY date_no)
)
SELECT snapshot_date, count(*) AS listed_movies, count(*) FILTER (since IS NULL) AS new_movies,
       count(*) FILTER (since = 1) AS stayed_movies, count(*) FILTER (since > 1) AS returned_movies,
       (SELECT count(*) FROM steps p WHERE p.date_no = s.date_no - 1 AND p.until IS DISTINCT FROM 1) AS left_movies
FROM steps s GROUP BY snapshot_date, date_no
