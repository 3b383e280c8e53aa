SELECT movie_id, snapshot_date, count(*) AS row_count, count(DISTINCT pulled_at) AS pull_count,
       count(*) FILTER (is_last) AS tied_rows, max(id) FILTER (is_last) AS winner_id,
       count(DISTINCT raw_payload) FILTER (is_last) > 1 AS is_ambiguous
FROM (
    SELECT *, pulled_at::DATE AS snapshot_date,
           pulled_at = max(pulled_at) OVER (PARTITION BY movie_id, pulled_at::DATE) AS is_last
    FROM movie_raw
)
GROUP BY movie_id, snapshot_date HAVING row_count > 1
