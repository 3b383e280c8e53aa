SELECT movie_id, title, count(*) AS days_tracked,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS avg_popularity,
       round(stddev_samp(popularity)::DECIMAL(30, 12), 2)::DOUBLE AS popularity_stddev
FROM known_facts GROUP BY movie_id, title HAVING days_tracked >= 2
