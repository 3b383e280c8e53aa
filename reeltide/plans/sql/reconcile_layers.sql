SELECT snapshot_date, count(*) FILTER (raw IS NULL) AS stored_only, count(*) FILTER (stored IS NULL) AS raw_only,
       count(*) FILTER (stored IS NOT DISTINCT FROM raw) AS same_rows,
       count(*) - stored_only - raw_only - same_rows AS different_rows
FROM (SELECT *, [popularity, vote_average, vote_count] AS stored FROM movie_daily_stat)
FULL JOIN (SELECT *, [popularity, vote_average, vote_count] AS raw FROM readings) USING (movie_id, snapshot_date)
GROUP BY snapshot_date
