WITH attempts AS (SELECT unnest([1, 2])::BIGINT AS attempt),
lists AS (
    SELECT id, pulled_at, raw_payload FROM genre_raw UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM genre_raw) + row_number() OVER (ORDER BY batch_no, page_number),
           pulled_at, response_body
    FROM responses JOIN good_pulls USING (batch_no) WHERE source_endpoint = 'genre/movie/list'
),
-- How often each list names each genre. Its incomplete entries count under a null id.
listed AS (
    SELECT id, count(*) AS entries,
           CASE WHEN json_type(entry -> '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND try_cast(entry ->> '$.id' AS DOUBLE) % 1 = 0 AND json_type(entry -> '$.name') = 'VARCHAR'
                THEN try_cast(entry ->> '$.id' AS BIGINT) END AS genre_id
    FROM (
        SELECT id, unnest(CASE WHEN json_valid(raw_payload) THEN json_extract(raw_payload, '$.genres[*]') END) AS entry
        FROM lists
    ) GROUP BY ALL
),
used_lists AS (
    FROM attempts, (
        SELECT *, (SELECT coalesce(sum(if(genre_id IS NULL, entries, (entries > 1)::INTEGER)), 0)
                   FROM listed WHERE listed.id = lists.id) AS faults
        FROM lists
    ) WHERE attempt = 1 OR faults = 0
    QUALIFY row_number() OVER (PARTITION BY attempt ORDER BY pulled_at DESC, id DESC) = 1
),
known_genres AS (
    SELECT attempt, genre_id FROM attempts, genre
    UNION SELECT attempt, genre_id FROM used_lists JOIN listed USING (id) WHERE genre_id IS NOT NULL
),
history AS (FROM attempts, typed_objects WHERE origin <> 'failed'),
unknown_links AS (
    FROM (SELECT attempt, id, unnest(genre_ids) AS genre_id FROM history) ANTI JOIN known_genres USING (attempt, genre_id)
),
used AS (
    FROM history WHERE attempt = 1 OR NOT (
        missing_title OR misfit_attribute OR misfit_measure OR id IN (SELECT id FROM unknown_links u WHERE u.attempt = 2)
    )
),
payloads AS (FROM used QUALIFY row_number() OVER (PARTITION BY attempt, movie_id ORDER BY pulled_at DESC, id DESC) = 1),
day_payloads AS (
    FROM used
    QUALIFY row_number() OVER (PARTITION BY attempt, movie_id, snapshot_date ORDER BY pulled_at DESC, id DESC) = 1
),
gates AS (
    SELECT attempt, sum(faults)::BIGINT AS violations FROM (
        SELECT attempt, 0 AS faults FROM attempts
        UNION ALL SELECT attempt, faults FROM used_lists
        UNION ALL SELECT attempt, missing_title::INTEGER + misfit_attribute::INTEGER FROM payloads
        UNION ALL SELECT attempt, misfit_measure::INTEGER FROM day_payloads
        UNION ALL SELECT attempt, 1 FROM unknown_links SEMI JOIN payloads USING (attempt, id)
    ) GROUP BY attempt
),
-- Every stored key with the attempt that wrote it. Attempt 0 stands for what was stored before.
written AS (
    FROM (
        SELECT 0 AS attempt, 'genres' AS kind, genre_id FROM genre
        UNION ALL BY NAME SELECT 0 AS attempt, 'movies' AS kind, movie_id FROM movie
        UNION ALL BY NAME SELECT 0 AS attempt, 'links' AS kind, * FROM movie_genre
        UNION ALL BY NAME SELECT 0 AS attempt, 'facts' AS kind, movie_id, snapshot_date, popularity FROM movie_daily_stat
        UNION ALL BY NAME SELECT 'genres' AS kind, * FROM known_genres
        UNION ALL BY NAME SELECT attempt, 'movies' AS kind, movie_id FROM payloads
        UNION ALL BY NAME SELECT attempt, 'links' AS kind, movie_id, unnest(genre_ids) AS genre_id FROM payloads
        UNION ALL BY NAME SELECT attempt, 'facts' AS kind, movie_id, snapshot_date, popularity FROM day_payloads
    ) WHERE attempt NOT IN (SELECT attempt FROM gates WHERE violations > 0)
),
afterwards AS (
    SELECT a.attempt, w.* EXCLUDE (attempt) FROM attempts a JOIN written w ON w.attempt <= a.attempt
    QUALIFY row_number() OVER (PARTITION BY a.attempt, kind, genre_id, movie_id, snapshot_date ORDER BY w.attempt DESC) = 1
),
messages AS (
    SELECT attempt, snapshot_date AS digest_date, movie_id AS leader_id
    FROM afterwards SEMI JOIN (FROM afterwards WHERE kind = 'movies') USING (attempt, movie_id) JOIN gates USING (attempt)
    WHERE kind = 'facts' AND violations = 0
    QUALIFY row_number() OVER (PARTITION BY attempt ORDER BY snapshot_date DESC, popularity DESC NULLS FIRST, movie_id) = 1
)
SELECT g.attempt, (SELECT count(*) FROM used WHERE used.attempt = g.attempt) AS raw_rows,
       violations, violations = 0 AS published,
       count(*) FILTER (kind = 'genres') AS genres, count(*) FILTER (kind = 'movies') AS movies,
       count(*) FILTER (kind = 'links') AS links, count(*) FILTER (kind = 'facts') AS facts, digest_date, leader_id
FROM gates g LEFT JOIN messages USING (attempt) LEFT JOIN afterwards USING (attempt)
GROUP BY g.attempt, violations, digest_date, leader_id
