SELECT genre_name, floor((snapshot_date - release_date) / 7)::BIGINT AS weeks_since_release,
       count(*) AS fact_count, count(DISTINCT movie_id) AS movie_count,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS avg_popularity
FROM known_facts JOIN movie_genre_names USING (movie_id)
WHERE release_date IS NOT NULL GROUP BY genre_name, weeks_since_release
