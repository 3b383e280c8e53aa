SELECT date_trunc('hour', pulled_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (r.missing_title) AS missing_title,
       count(*) FILTER (r.missing_popularity) AS missing_popularity,
       count(*) FILTER (misfit_attribute OR misfit_measure) AS misfit_rows
FROM typed_raw r GROUP BY hour_start
