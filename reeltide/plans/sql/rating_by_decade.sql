SELECT year(release_date) // 10 * 10 AS decade, count(DISTINCT movie_id) AS movie_count,
       round(((sum(vote_average) * 1000000)::HUGEINT // count(vote_average)) * 0.000001, 2)::DOUBLE AS avg_rating
FROM known_facts WHERE release_date IS NOT NULL GROUP BY ALL
