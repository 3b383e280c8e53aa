SELECT movie_id, genre_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       bool_or(id IN (SELECT id FROM newest_payloads)) AS is_current
FROM (SELECT *, unnest(genre_ids) AS genre_id FROM readings) GROUP BY movie_id, genre_id
