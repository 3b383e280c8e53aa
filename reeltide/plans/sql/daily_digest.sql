SELECT snapshot_date, caption, coalesce(poster_path <> '', false) AS with_photo
FROM digests ORDER BY snapshot_date DESC LIMIT 1
