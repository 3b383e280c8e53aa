WITH nulls AS (
    SELECT 'movie_raw' AS table_name, count(*) - count(COLUMNS(* EXCLUDE (page_number))) FROM movie_raw
    UNION ALL BY NAME SELECT 'genre_raw' AS table_name, count(*) - count(COLUMNS(*)) FROM genre_raw
    UNION ALL BY NAME SELECT 'genre' AS table_name, count(*) - count(COLUMNS(*)) FROM genre
    UNION ALL BY NAME SELECT 'movie' AS table_name, count(*) - count(COLUMNS(['movie_id', 'title'])) FROM movie
    UNION ALL BY NAME SELECT 'movie_genre' AS table_name, count(*) - count(COLUMNS(*)) FROM movie_genre
    UNION ALL BY NAME
    SELECT 'movie_daily_stat' AS table_name, count(*) - count(COLUMNS(['movie_id', 'snapshot_date']))
    FROM movie_daily_stat
)
SELECT table_name, 'not_null' AS rule_name, column_names, violations
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_names VALUE violations)
UNION ALL SELECT 'movie_raw', 'unique', 'id', count(*)
FROM (FROM movie_raw QUALIFY count(*) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'genre_raw', 'unique', 'id', count(*)
FROM (FROM genre_raw QUALIFY count(*) OVER (PARTITION BY id) > 1)
UNION ALL SELECT 'genre', 'unique', 'genre_id', count(*)
FROM (FROM genre QUALIFY count(*) OVER (PARTITION BY genre_id) > 1)
UNION ALL SELECT 'movie', 'unique', 'movie_id', count(*)
FROM (FROM movie QUALIFY count(*) OVER (PARTITION BY movie_id) > 1)
UNION ALL SELECT 'movie_genre', 'unique', 'movie_id, genre_id', count(*)
FROM (FROM movie_genre QUALIFY count(*) OVER (PARTITION BY movie_id, genre_id) > 1)
UNION ALL SELECT 'movie_daily_stat', 'unique', 'movie_id, snapshot_date', count(*)
FROM (FROM movie_daily_stat QUALIFY count(*) OVER (PARTITION BY movie_id, snapshot_date) > 1)
UNION ALL SELECT 'movie_genre', 'has_parent', 'movie_id', count(movie_id)
FROM movie_genre ANTI JOIN movie USING (movie_id)
UNION ALL SELECT 'movie_genre', 'has_parent', 'genre_id', count(genre_id)
FROM movie_genre ANTI JOIN genre USING (genre_id)
UNION ALL SELECT 'movie_daily_stat', 'has_parent', 'movie_id', count(movie_id)
FROM movie_daily_stat ANTI JOIN movie USING (movie_id)
