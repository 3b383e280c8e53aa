SELECT batch_no, page_number::BIGINT AS page_number,
       (SELECT coalesce(max(id), 0) FROM genre_raw) + row_number() OVER (ORDER BY batch_no, r.page_number) AS id,
       response_body AS raw_payload, pulled_at, len(body -> '$.genres[*]') AS genre_count
FROM responses r JOIN good_pulls USING (batch_no) WHERE source_endpoint = 'genre/movie/list'
