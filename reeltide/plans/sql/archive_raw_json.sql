SELECT pulled_at::DATE AS pull_date, count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
       count(*) - count(page_number) AS rows_without_page, max(id) AS max_id, max(pulled_at) AS last_pulled_at,
       sum(length(raw_payload))::BIGINT AS payload_chars
FROM movie_raw GROUP BY pull_date
