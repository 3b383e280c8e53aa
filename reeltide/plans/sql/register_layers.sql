SELECT 'bronze' AS layer, 'movie_raw' AS relation_name, 'table' AS kind, count(*) AS row_count FROM movie_raw
UNION ALL SELECT 'bronze', 'genre_raw', 'table', count(*) FROM genre_raw
UNION ALL SELECT 'silver', 'movie', 'table', count(*) FROM movie
UNION ALL SELECT 'silver', 'genre', 'table', count(*) FROM genre
UNION ALL SELECT 'silver', 'movie_genre', 'table', count(*) FROM movie_genre
UNION ALL SELECT 'silver', 'movie_daily_stat', 'table', count(*) FROM movie_daily_stat
UNION ALL SELECT 'gold', 'dim_movie', 'view', count(*) FROM movie
UNION ALL SELECT 'gold', 'dim_genre', 'view', count(*) FROM genre
UNION ALL SELECT 'gold', 'dim_date', 'view', count(DISTINCT snapshot_date) FROM movie_daily_stat
UNION ALL SELECT 'gold', 'fact_movie_snapshot', 'view', count(*) FROM movie_daily_stat
UNION ALL SELECT 'gold', 'movie_with_genres', 'view', count(*) FROM movie
