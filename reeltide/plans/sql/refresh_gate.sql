SELECT *, sum(violations) OVER () = 0 AS published
FROM (
    SELECT 'missing_title' AS rule_name, count(*) AS checked, count(*) FILTER (missing_title) AS violations
    FROM newest_payloads
    UNION ALL SELECT 'misfit_attribute', count(*), count(*) FILTER (misfit_attribute) FROM newest_payloads
    UNION ALL SELECT 'misfit_measure', count(*), count(*) FILTER (misfit_measure) FROM readings
    UNION ALL SELECT 'unknown_genre', count(*), count(*) - count(genre_name)
    FROM offered_links LEFT JOIN refreshed_genres USING (genre_id)
    UNION ALL SELECT 'incomplete_genre', count(*), count(*) FILTER (NOT is_complete)
    FROM genre_entries WHERE is_newest
    UNION ALL SELECT 'repeated_genre', count(*), count(*) FILTER (entries > 1)
    FROM (SELECT count(*) AS entries FROM genre_entries WHERE is_newest AND is_complete GROUP BY genre_id)
)
