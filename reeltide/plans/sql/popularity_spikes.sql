SELECT movie_id, snapshot_date, title, popularity::DOUBLE AS popularity,
       total::DOUBLE / known AS baseline, popularity::DOUBLE / baseline AS spike_ratio
FROM (
    SELECT *, sum(popularity) OVER earlier AS total, count(popularity) OVER earlier AS known
    FROM known_facts
    WINDOW earlier AS (PARTITION BY movie_id ORDER BY snapshot_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
) f
WHERE total > 0 AND f.popularity * known >= 2 * total
