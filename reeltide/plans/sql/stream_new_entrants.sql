SELECT movie_id, pulled_at AS first_seen_at, title, popularity::DOUBLE AS popularity,
       NOT EXISTS (
           FROM movie_daily_stat f WHERE f.movie_id = r.movie_id AND f.snapshot_date < r.snapshot_date
       ) AS is_new
FROM typed_raw r QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pulled_at, id) = 1
