WITH marked AS (
    SELECT *, pulled_at > (SELECT max(pulled_at) - INTERVAL 14 DAY FROM movie_raw) AS is_later FROM typed_raw
)
SELECT movie_id, id AS raw_id, pulled_at, title, release_date,
       popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count::BIGINT AS vote_count,
       movie_id IN (SELECT movie_id FROM marked WHERE is_later) AS seen_later
FROM marked WHERE NOT is_later
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pulled_at DESC, id DESC) = 1
