SELECT list_position, movie_id, title, popularity::DOUBLE AS popularity, poster_path, overview
FROM chart
WHERE list_position <= 5 AND snapshot_date = (SELECT max(snapshot_date) FROM movie_daily_stat)
