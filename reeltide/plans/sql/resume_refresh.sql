SELECT table_name, rows_before, rows_offered, rows_offered - rows_accepted AS rows_refused, rows_after
FROM (VALUES
    ('genre', (SELECT count(*) FROM genre), (SELECT count(*) FROM accepted_genres),
     (SELECT count(*) FROM accepted_genres), (SELECT count(*) FROM refreshed_genres)),
    ('movie', (SELECT count(*) FROM movie), (SELECT count(*) FROM newest_payloads),
     (SELECT count(*) FROM accepted_movies), (SELECT count(*) FROM refreshed_movies)),
    ('movie_genre', (SELECT count(*) FROM movie_genre), (SELECT count(*) FROM offered_links),
     (SELECT count(*) FROM accepted_links), (SELECT count(*) FROM refreshed_links)),
    ('movie_daily_stat', (SELECT count(*) FROM movie_daily_stat), (SELECT count(*) FROM readings),
     (SELECT count(*) FROM accepted_facts), (SELECT count(*) FROM refreshed_facts))
) counts(table_name, rows_before, rows_offered, rows_accepted, rows_after)
