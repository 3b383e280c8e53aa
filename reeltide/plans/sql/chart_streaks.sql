SELECT movie_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*) AS days_listed,
       max(popularity)::DOUBLE AS peak_popularity,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM movie_daily_stat) AS is_open
FROM (SELECT *, date_no - row_number() OVER (PARTITION BY movie_id ORDER BY date_no) AS run FROM numbered_facts)
GROUP BY movie_id, run
