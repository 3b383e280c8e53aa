SELECT movie_id, title, release_date,
       (SELECT count(*) FROM refreshed_links link WHERE link.movie_id = m.movie_id) AS genre_count,
       count(snapshot_date) AS days_tracked, max(snapshot_date) AS last_date,
       sum(popularity)::DOUBLE AS popularity_sum
FROM refreshed_movies m LEFT JOIN refreshed_facts USING (movie_id)
GROUP BY m.movie_id, title, release_date
