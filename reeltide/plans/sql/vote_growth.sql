WITH counted AS (FROM movie_daily_stat WHERE vote_count IS NOT NULL)
SELECT f.movie_id, f.snapshot_date, p.snapshot_date AS previous_date,
       f.vote_count::BIGINT - p.vote_count AS votes_gained,
       votes_gained / (f.snapshot_date - p.snapshot_date) AS votes_per_day,
       (f.vote_average::DECIMAL(20, 6) - p.vote_average)::DOUBLE AS rating_change
FROM counted f ASOF JOIN counted p ON f.movie_id = p.movie_id AND f.snapshot_date > p.snapshot_date
