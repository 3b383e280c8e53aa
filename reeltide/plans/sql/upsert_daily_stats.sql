SELECT movie_id, snapshot_date, new.popularity::DOUBLE AS popularity, new.vote_average::DOUBLE AS vote_average,
       new.vote_count::BIGINT AS vote_count,
       CASE WHEN old.movie_id IS NULL THEN 'inserted'
            WHEN [old.popularity, old.vote_average, old.vote_count]
                 IS DISTINCT FROM [new.popularity, new.vote_average, new.vote_count] THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM refreshed_facts new LEFT JOIN movie_daily_stat old USING (movie_id, snapshot_date)
