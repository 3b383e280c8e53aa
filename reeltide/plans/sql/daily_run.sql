WITH history AS (FROM typed_objects WHERE origin <> 'failed'),
new_movies AS (
    SELECT movie_id, title FROM history
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pulled_at DESC, id DESC) = 1
        AND NOT missing_title AND NOT misfit_attribute
),
new_facts AS (
    SELECT movie_id, snapshot_date, popularity FROM history
    QUALIFY row_number() OVER (PARTITION BY movie_id, snapshot_date ORDER BY pulled_at DESC, id DESC) = 1
        AND NOT misfit_measure
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST) AS daily_rank
    FROM (
        FROM new_facts UNION ALL
        SELECT movie_id, snapshot_date, popularity
        FROM movie_daily_stat ANTI JOIN new_facts USING (movie_id, snapshot_date)
    ) JOIN (
        FROM new_movies UNION ALL SELECT movie_id, title FROM movie ANTI JOIN new_movies USING (movie_id)
    ) USING (movie_id)
)
SELECT movie_id, snapshot_date, title, popularity::DOUBLE AS popularity, daily_rank,
       lag(daily_rank) OVER (PARTITION BY movie_id ORDER BY snapshot_date) - daily_rank AS rank_change
FROM ranked QUALIFY snapshot_date = max(snapshot_date) OVER ()
