WITH weeks AS (
    SELECT movie_id, date_trunc('week', snapshot_date)::DATE AS week,
           min(week) OVER (PARTITION BY movie_id) AS cohort_week
    FROM movie_daily_stat
)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_since, cohort_size,
       count(DISTINCT movie_id) AS listed_movies, listed_movies / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT movie_id) AS cohort_size FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
