SELECT pulled_at, source_endpoint, page_number::BIGINT AS page_number,
       count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
       (sum(count(*)) OVER pull)::BIGINT AS pull_rows, count(r.page_number) OVER pull AS pull_pages
FROM movie_raw r GROUP BY pulled_at, source_endpoint, r.page_number
WINDOW pull AS (PARTITION BY pulled_at, source_endpoint)
