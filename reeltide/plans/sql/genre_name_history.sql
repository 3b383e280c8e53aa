WITH names AS (FROM listed_genres WHERE id IN (SELECT max(id) FROM genre_raw GROUP BY pulled_at)),
steps AS (
    SELECT genre_id, pulled_at, genre_name AS new_name,
           lag(genre_name) OVER (PARTITION BY genre_id ORDER BY pulled_at) AS old_name
    FROM (SELECT pulled_at, unnest((SELECT list(DISTINCT genre_id) FROM names)) AS genre_id FROM names GROUP BY 1)
    LEFT JOIN names USING (pulled_at, genre_id)
)
SELECT genre_id, pulled_at,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'renamed' END AS change_kind,
       old_name, new_name
FROM steps WHERE old_name IS DISTINCT FROM new_name
