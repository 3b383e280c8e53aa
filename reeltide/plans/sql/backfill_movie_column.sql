SELECT movie.*, if(json_type(object -> '$.backdrop_path') = 'VARCHAR', object ->> '$.backdrop_path', NULL) AS backdrop_path
FROM movie LEFT JOIN (
    FROM movie_objects WHERE origin = 'raw'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pulled_at DESC, id DESC) = 1
) USING (movie_id)
