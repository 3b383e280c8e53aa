SELECT movie_id, id AS raw_id, pulled_at,
       title, original_title, original_language, release_date, overview, poster_path
FROM newest_payloads
