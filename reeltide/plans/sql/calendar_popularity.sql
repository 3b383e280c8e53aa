SELECT d.movie_id, calendar_date, max(snapshot_date) = calendar_date AS is_observed,
       arg_max(popularity, snapshot_date)::DOUBLE AS last_popularity,
       round(((sum(popularity) FILTER (calendar_date - snapshot_date < 7) * 1000000)::HUGEINT
              // count(popularity) FILTER (calendar_date - snapshot_date < 7)) * 0.000001, 2)
           ::DOUBLE AS week_avg_popularity
FROM (
    SELECT movie_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM movie_daily_stat GROUP BY movie_id
) d JOIN movie_daily_stat f ON f.movie_id = d.movie_id AND snapshot_date <= calendar_date
GROUP BY d.movie_id, calendar_date
