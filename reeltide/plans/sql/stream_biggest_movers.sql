SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY rank_change DESC, movie_id) AS list_position,
       movie_id, daily_rank, rank_change
FROM ranked_readings WHERE rank_change IS NOT NULL QUALIFY list_position <= 3
