WITH RECURSIVE scored AS (
    SELECT movie_id, snapshot_date, ln(1 + popularity::DOUBLE) AS y FROM movie_daily_stat WHERE popularity >= 0
),
effects AS (
    SELECT 0 AS step, snapshot_date, count(*) AS fact_count, 0::DOUBLE AS effect FROM scored GROUP BY snapshot_date
    UNION ALL
    SELECT step + 1, snapshot_date, count(*), avg(y - level)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY movie_id) AS level
        FROM scored JOIN effects USING (snapshot_date) WHERE step < 10
    )
    GROUP BY step, snapshot_date
)
SELECT snapshot_date, fact_count, exp(effect) AS day_factor FROM effects WHERE step = 10
