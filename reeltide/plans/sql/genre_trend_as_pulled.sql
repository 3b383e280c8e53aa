SELECT genre_id, snapshot_date,
       (SELECT genre_name FROM listed_genres g
        WHERE g.genre_id = r.genre_id AND g.pulled_at::DATE <= r.snapshot_date
        ORDER BY g.pulled_at DESC, g.id DESC LIMIT 1) AS genre_name,
       count(*) AS movie_count,
       round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 2)::DOUBLE AS avg_popularity
FROM (SELECT snapshot_date, popularity, unnest(genre_ids) AS genre_id FROM readings) r
GROUP BY genre_id, snapshot_date
