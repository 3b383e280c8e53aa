SELECT *, true AS is_new FROM (FROM refreshed_links EXCEPT FROM movie_genre)
UNION ALL
SELECT DISTINCT *, false FROM movie_genre
