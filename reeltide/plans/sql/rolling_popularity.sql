SELECT movie_id, title, snapshot_date, popularity::DOUBLE AS popularity,
       round(((sum(f.popularity) OVER recent * 1000000)::HUGEINT // count(f.popularity) OVER recent) * 0.000001, 2)
           ::DOUBLE AS rolling_7day_avg_popularity
FROM known_facts f
WINDOW recent AS (PARTITION BY movie_id ORDER BY snapshot_date ROWS 6 PRECEDING)
