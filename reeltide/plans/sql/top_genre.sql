SELECT genre_name,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 1)::DOUBLE AS avg_popularity
FROM genre_facts WHERE snapshot_date = (SELECT max(snapshot_date) FROM movie_daily_stat)
GROUP BY genre_name ORDER BY avg_popularity DESC NULLS FIRST, genre_name LIMIT 1
