SELECT batch_no, page_number::BIGINT AS page_number, entry_no, pulled_at,
       CASE WHEN json_type(entry -> '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND try_cast(entry ->> '$.id' AS DOUBLE) % 1 = 0
            THEN try_cast(entry ->> '$.id' AS BIGINT) END AS genre_id,
       CASE WHEN json_type(entry -> '$.name') = 'VARCHAR' THEN entry ->> '$.name' END AS genre_name
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (SELECT *, body -> '$.genres[*]' AS entries FROM responses)
    WHERE source_endpoint = 'genre/movie/list' AND status_code = 200
)
