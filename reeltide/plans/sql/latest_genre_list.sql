SELECT genre_id, genre_name, pulled_at FROM listed_genres WHERE is_newest
