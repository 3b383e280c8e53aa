SELECT row_number() OVER best AS list_position, movie_id, title, rank_change
FROM chart
WHERE rank_change IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM movie_daily_stat)
WINDOW best AS (ORDER BY rank_change DESC, movie_id)
QUALIFY row_number() OVER best <= 3
