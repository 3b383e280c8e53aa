SELECT 'rolling_popularity' AS report_name, count(*) AS row_count FROM known_facts
UNION ALL SELECT 'rank_change', count(*) FROM known_facts
UNION ALL SELECT 'genre_trend', count(DISTINCT (genre_name, snapshot_date)) FROM genre_facts
UNION ALL SELECT 'vote_correlation', 1
UNION ALL SELECT 'popularity_volatility', count(DISTINCT movie_id) FROM chart WHERE rank_change IS NOT NULL
UNION ALL SELECT 'new_entrants', count(DISTINCT debut)
FROM (SELECT min(snapshot_date) AS debut FROM movie_daily_stat GROUP BY movie_id)
UNION ALL SELECT 'rating_by_decade', count(DISTINCT year(release_date) // 10) FROM known_facts
UNION ALL SELECT 'hidden_gems', count(*)
FROM last_facts JOIN movie USING (movie_id) WHERE vote_count_quartile = 1 AND vote_average >= 7
