SELECT snapshot_date, count(*) AS new_movies_today
FROM (FROM movie_daily_stat QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY snapshot_date) = 1)
GROUP BY snapshot_date
