SELECT d.genre_name, d.snapshot_date, count(DISTINCT movie_id) AS movies_28d
FROM (SELECT DISTINCT genre_name, snapshot_date FROM genre_facts) d
JOIN genre_facts f ON f.genre_name = d.genre_name AND d.snapshot_date - f.snapshot_date BETWEEN 0 AND 27
GROUP BY d.genre_name, d.snapshot_date
