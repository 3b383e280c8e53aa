SELECT batch_no, min(pulled_at) AS pulled_at, count(*) AS response_count,
       (SELECT count(*) FROM api_responses a WHERE a.batch_no = r.batch_no) - count(*) AS repeated_rows,
       count(*) FILTER (is_bad) AS bad_responses,
       coalesce(max(page) - count(page), 0)::BIGINT AS skipped_pages,
       bool_or(source_endpoint = 'genre/movie/list' AND NOT is_bad) AS has_genre_list,
       bad_responses = 0 AS loadable
FROM (
    SELECT *, CASE WHEN source_endpoint = 'movie/popular' AND page_number > 0 THEN page_number END AS page
    FROM judged_responses
) r
GROUP BY batch_no
