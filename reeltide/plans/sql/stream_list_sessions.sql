WITH gaps AS (
    SELECT *, pulled_at > lag(pulled_at) OVER (PARTITION BY movie_id ORDER BY pulled_at) + INTERVAL 36 HOUR AS is_return
    FROM movie_raw
)
SELECT movie_id, min(pulled_at) AS first_seen_at, max(pulled_at) AS last_seen_at, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (is_return) OVER (PARTITION BY movie_id ORDER BY pulled_at) AS stay FROM gaps)
GROUP BY movie_id, stay
