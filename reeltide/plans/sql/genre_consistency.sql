SELECT genre_name, count(*) AS days_tracked, avg(mean) AS avg_daily_popularity,
       stddev_samp(mean) AS daily_stddev, count(*) FILTER (is_top) AS days_on_top
FROM (
    SELECT genre_name,
           round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS mean,
           rank() OVER (PARTITION BY snapshot_date ORDER BY mean DESC) = 1 AS is_top
    FROM genre_facts WHERE popularity IS NOT NULL GROUP BY genre_name, snapshot_date
)
GROUP BY genre_name
