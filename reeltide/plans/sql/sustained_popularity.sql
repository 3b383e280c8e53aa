WITH RECURSIVE days AS (SELECT movie_id, popularity::DOUBLE AS value FROM movie_daily_stat WHERE popularity >= 0),
levels AS (
    SELECT 0 AS step, movie_id, count(*) AS days_used, avg(value) AS avg_popularity, avg(value) AS level
    FROM days GROUP BY movie_id
    UNION ALL
    SELECT step + 1, movie_id, count(*), avg(value), avg(least(value, 1.5 * level))
    FROM days JOIN levels USING (movie_id) WHERE step < 10 GROUP BY step, movie_id
)
SELECT movie_id, days_used, avg_popularity, level AS sustained_popularity FROM levels WHERE step = 10
