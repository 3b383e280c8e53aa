SELECT new.*,
       CASE WHEN old.genre_id IS NULL THEN 'inserted'
            WHEN old.genre_name = new.genre_name THEN 'unchanged' ELSE 'updated' END AS outcome
FROM refreshed_genres new LEFT JOIN genre old ON old.genre_id = new.genre_id
