SELECT *, if(movie_id IN (SELECT movie_id FROM movie), 'updated', 'inserted') AS outcome
FROM (FROM refreshed_movies EXCEPT FROM movie)
UNION ALL
SELECT *, 'unchanged' FROM (FROM refreshed_movies INTERSECT FROM movie)
