WITH pulls AS (
    SELECT *, [title, original_title, original_language, release_date::VARCHAR, overview, poster_path] AS attributes
    FROM typed_raw QUALIFY id = max(id) OVER (PARTITION BY movie_id, pulled_at)
),
changes AS (
    FROM pulls QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY movie_id ORDER BY pulled_at)
)
SELECT movie_id, row_number() OVER history AS version_no, pulled_at AS valid_from,
       lead(pulled_at) OVER history AS valid_to,
       title, original_title, original_language, release_date, overview, poster_path
FROM changes WINDOW history AS (PARTITION BY movie_id ORDER BY pulled_at)
