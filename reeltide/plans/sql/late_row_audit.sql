SELECT pulled_at::DATE AS pull_date, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
       max(delay) // 1000000 AS max_delay_seconds
FROM (SELECT *, epoch_us(max(pulled_at) OVER (ORDER BY id)) - epoch_us(pulled_at) AS delay FROM movie_raw)
GROUP BY pull_date
