WITH links AS (FROM movie_genre UNION FROM offered_links),
facts AS (
    SELECT movie_id, snapshot_date FROM movie_daily_stat UNION SELECT movie_id, pulled_at::DATE FROM movie_raw
)
SELECT rule_name, parent_id, count(*) AS child_rows
FROM (
    SELECT 'link_movie' AS rule_name, movie_id AS parent_id FROM links ANTI JOIN refreshed_movies USING (movie_id)
    UNION ALL SELECT 'link_genre', genre_id FROM links ANTI JOIN refreshed_genres USING (genre_id)
    UNION ALL SELECT 'fact_movie', movie_id FROM facts ANTI JOIN refreshed_movies USING (movie_id)
)
GROUP BY rule_name, parent_id
