SELECT year, month, is_weekend, original_language,
       count(*) AS fact_count, count(DISTINCT movie_id) AS movie_count,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS avg_popularity,
       round(((sum(vote_average) * 1000000)::HUGEINT // count(vote_average)) * 0.000001, 2)::DOUBLE AS avg_rating,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month, is_weekend) AS list_share
FROM (
    SELECT *, year(snapshot_date) AS year, month(snapshot_date) AS month, isodow(snapshot_date) >= 6 AS is_weekend
    FROM known_facts
)
GROUP BY year, month, is_weekend, original_language
