SELECT genre_name, snapshot_date,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS avg_popularity,
       count(DISTINCT movie_id) AS movie_count
FROM genre_facts GROUP BY genre_name, snapshot_date
