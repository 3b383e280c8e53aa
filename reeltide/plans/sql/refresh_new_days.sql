WITH cutoff AS (SELECT max(pulled_at) - INTERVAL 14 DAY AS moment FROM movie_raw),
early_raw AS (FROM typed_raw WHERE id < ALL (SELECT id FROM movie_raw, cutoff WHERE pulled_at > moment)),
early_list AS (
    SELECT id FROM genre_raw WHERE id < ALL (SELECT id FROM genre_raw, cutoff WHERE pulled_at > moment)
    ORDER BY pulled_at DESC, id DESC LIMIT 1
),
-- What each refresh would offer if it read all of its raw rows. Step 0 is what was stored before.
history AS (SELECT 1 AS step, * FROM early_raw UNION ALL SELECT 2, * FROM typed_raw),
payloads AS (FROM history QUALIFY row_number() OVER (PARTITION BY step, movie_id ORDER BY pulled_at DESC, id DESC) = 1),
day_payloads AS (
    FROM history
    QUALIFY row_number() OVER (PARTITION BY step, movie_id, snapshot_date ORDER BY pulled_at DESC, id DESC) = 1
),
all_genres AS (
    SELECT genre_id, min(step) AS genre_since FROM (
        SELECT 0 AS step, genre_id FROM genre
        UNION ALL SELECT 1, genre_id FROM listed_genres SEMI JOIN early_list USING (id)
        UNION ALL SELECT 2, genre_id FROM accepted_genres
    ) GROUP BY genre_id
),
all_movies AS (
    SELECT movie_id, min(step) AS movie_since, arg_max(title, step) AS stored_title FROM (
        SELECT 0 AS step, movie_id, title FROM movie
        UNION ALL SELECT step, movie_id, title FROM payloads WHERE NOT missing_title AND NOT misfit_attribute
    ) GROUP BY movie_id
),
all_links AS (
    FROM movie_genre UNION
    SELECT movie_id, genre_id FROM (SELECT step, movie_id, unnest(genre_ids) AS genre_id FROM payloads)
    JOIN all_movies USING (movie_id) JOIN all_genres USING (genre_id) WHERE greatest(movie_since, genre_since) <= step
),
versions AS (
    SELECT *, [popularity, vote_average, vote_count]::VARCHAR AS measures FROM (
        SELECT 0 AS step, * FROM movie_daily_stat
        UNION ALL SELECT step, movie_id, snapshot_date, popularity, vote_average, vote_count
        FROM day_payloads JOIN all_movies USING (movie_id) WHERE NOT misfit_measure AND movie_since <= step
    )
),
final_facts AS (
    SELECT *, lag(measures) OVER (PARTITION BY movie_id, snapshot_date ORDER BY step) AS earlier FROM versions
    QUALIFY step = max(step) OVER (PARTITION BY movie_id, snapshot_date)
)
SELECT movie_id, snapshot_date, popularity::DOUBLE AS popularity, vote_average::DOUBLE AS vote_average, vote_count,
       stored_title AS title, (SELECT count(*) FROM all_links link WHERE link.movie_id = f.movie_id) AS genre_count,
       CASE WHEN step < 2 OR earlier = measures THEN 'unchanged' WHEN earlier IS NULL THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM final_facts f LEFT JOIN all_movies USING (movie_id)
