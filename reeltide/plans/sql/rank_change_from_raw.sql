SELECT movie_id, r.snapshot_date, newest.title, r.popularity::DOUBLE AS popularity,
       daily_rank, previous_day_rank, rank_change
FROM ranked_readings r JOIN newest_payloads newest USING (movie_id)
