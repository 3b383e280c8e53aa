-- The terms that the definitions in this folder are written in (DuckDB dialect).
-- DuckDB averages in doubles, so an exact mean is spelt as a division of whole millionths.
WITH
responses AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(response_body) THEN
               CASE WHEN json_type(response_body) = 'OBJECT' THEN response_body::JSON END
           END AS body
    FROM api_responses
),
response_entries AS (
    SELECT *,
           CASE WHEN json_type(entry -> '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND try_cast(entry ->> '$.id' AS DOUBLE) % 1 = 0
                THEN try_cast(entry ->> '$.id' AS BIGINT) END AS movie_id
    FROM (
        SELECT batch_no, source_endpoint, page_number, pulled_at, status_code,
               unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (SELECT *, body -> '$.results[*]' AS entries FROM responses)
    )
),
judged_responses AS (
    SELECT *,
           status_code IS DISTINCT FROM 200 OR body IS NULL OR EXISTS (
               FROM response_entries e
               WHERE e.batch_no = r.batch_no AND e.source_endpoint = r.source_endpoint
                 AND e.page_number = r.page_number AND e.movie_id IS NULL
           ) AS is_bad
    FROM responses r
),
good_pulls AS (
    SELECT batch_no FROM judged_responses GROUP BY batch_no HAVING NOT bool_or(is_bad)
),
-- The entries of readable pages. Those of good pulls carry the id that a load gives them.
landed_entries AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM movie_raw)
              + row_number() OVER (ORDER BY NOT is_loadable, batch_no, page_number, entry_no) AS id
    FROM (SELECT *, batch_no IN (FROM good_pulls) AS is_loadable FROM response_entries)
    WHERE source_endpoint = 'movie/popular' AND status_code = 200
),
movie_objects AS (
    SELECT 'raw' AS origin, id, movie_id, pulled_at,
           CASE WHEN json_valid(raw_payload) THEN raw_payload::JSON END AS object
    FROM movie_raw
    UNION ALL
    SELECT if(is_loadable, 'loadable', 'failed'), id, movie_id, pulled_at, entry FROM landed_entries
),
-- One row per movie object and checked key.
payload_values AS (
    SELECT *, coalesce(kind = 'NULL' OR (field = 'release_date' AND text = ''), true) AS is_missing,
           coalesce(CASE
               WHEN field = 'release_date' THEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}')
                   AND try_cast(text AS DATE) >= DATE '0001-01-01'
               WHEN field IN ('popularity', 'vote_average') THEN is_numeral
                   AND try_cast(text AS DECIMAL(18, 6)) IS NOT NULL
               WHEN field = 'vote_count' THEN is_numeral AND try_cast(text AS DOUBLE) % 1 = 0
                   AND try_cast(text AS INTEGER) IS NOT NULL
               WHEN field = 'genre_ids' THEN kind = 'ARRAY' AND false NOT IN [
                   coalesce(json_type(e) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            AND try_cast(e::VARCHAR AS DOUBLE) % 1 = 0
                            AND try_cast(e::VARCHAR AS BIGINT) IS NOT NULL, false)
                   FOR e IN json_extract(value, '$[*]')]
               ELSE kind = 'VARCHAR'
           END, false) AS fits,
           NOT is_missing AND NOT fits AS is_misfit
    FROM (
        SELECT origin, id, movie_id, pulled_at, field, json_extract(object, '$.' || field) AS value,
               json_type(value) AS kind, value ->> '$' AS text,
               kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?\d+(\.\d+)?') AS is_numeral,
               field IN ('popularity', 'vote_average', 'vote_count') AS is_measure
        FROM movie_objects, unnest([
            'title', 'original_title', 'original_language', 'release_date', 'overview', 'poster_path',
            'popularity', 'vote_average', 'vote_count', 'genre_ids'
        ]) AS fields(field)
    )
),
typed_objects AS (
    SELECT origin, id, movie_id, pulled_at, pulled_at::DATE AS snapshot_date,
           max(text) FILTER (fits AND field = 'title') AS title,
           max(text) FILTER (fits AND field = 'original_title') AS original_title,
           max(text) FILTER (fits AND field = 'original_language') AS original_language,
           (max(text) FILTER (fits AND field = 'release_date'))::DATE AS release_date,
           max(text) FILTER (fits AND field = 'overview') AS overview,
           max(text) FILTER (fits AND field = 'poster_path') AS poster_path,
           (max(text) FILTER (fits AND field = 'popularity'))::DECIMAL(18, 6) AS popularity,
           (max(text) FILTER (fits AND field = 'vote_average'))::DECIMAL(18, 6) AS vote_average,
           (max(text) FILTER (fits AND field = 'vote_count'))::BIGINT AS vote_count,
           list_distinct((max(text) FILTER (fits AND field = 'genre_ids'))::BIGINT[]) AS genre_ids,
           bool_or(is_missing AND field = 'title') AS missing_title,
           bool_or(is_missing AND field = 'popularity') AS missing_popularity,
           bool_or(is_misfit AND NOT is_measure AND field <> 'genre_ids') AS misfit_attribute,
           bool_or(is_misfit AND is_measure) AS misfit_measure
    FROM payload_values
    GROUP BY origin, id, movie_id, pulled_at
),
typed_raw AS (
    FROM typed_objects WHERE origin = 'raw'
),
newest_payloads AS (
    FROM typed_raw QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY pulled_at DESC, id DESC) = 1
),
readings AS (
    FROM typed_raw
    QUALIFY row_number() OVER (PARTITION BY movie_id, snapshot_date ORDER BY pulled_at DESC, id DESC) = 1
),
ranked_readings AS (
    SELECT *, lag(daily_rank) OVER (PARTITION BY movie_id ORDER BY snapshot_date) AS previous_day_rank,
           previous_day_rank - daily_rank AS rank_change
    FROM (
        SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST) AS daily_rank
        FROM readings
    )
),
genre_entries AS (
    SELECT *,
           CASE WHEN json_type(entry -> '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND try_cast(entry ->> '$.id' AS DOUBLE) % 1 = 0
                THEN try_cast(entry ->> '$.id' AS BIGINT) END AS genre_id,
           CASE WHEN json_type(entry -> '$.name') = 'VARCHAR' THEN entry ->> '$.name' END AS genre_name,
           genre_id IS NOT NULL AND genre_name IS NOT NULL AS is_complete,
           id = (SELECT id FROM genre_raw ORDER BY pulled_at DESC, id DESC LIMIT 1) AS is_newest
    FROM (
        SELECT id, pulled_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM (
            SELECT *, CASE WHEN json_valid(raw_payload) THEN json_extract(raw_payload, '$.genres[*]') END AS entries
            FROM genre_raw
        )
    )
),
listed_genres AS (
    FROM genre_entries WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY id, genre_id ORDER BY entry_no DESC) = 1
),
accepted_genres AS (
    SELECT genre_id, genre_name FROM listed_genres WHERE is_newest
),
accepted_movies AS (
    SELECT movie_id, title, original_title, original_language, release_date, overview, poster_path
    FROM newest_payloads WHERE NOT missing_title AND NOT misfit_attribute
),
offered_links AS (
    SELECT movie_id, unnest(genre_ids) AS genre_id FROM newest_payloads
),
-- The stored tables after a refresh.
refreshed_genres AS (
    FROM accepted_genres UNION ALL FROM genre ANTI JOIN accepted_genres USING (genre_id)
),
refreshed_movies AS (
    FROM accepted_movies UNION ALL FROM movie ANTI JOIN accepted_movies USING (movie_id)
),
accepted_links AS (
    FROM offered_links SEMI JOIN refreshed_movies USING (movie_id) SEMI JOIN refreshed_genres USING (genre_id)
),
accepted_facts AS (
    SELECT movie_id, snapshot_date, popularity, vote_average, vote_count
    FROM readings SEMI JOIN refreshed_movies USING (movie_id) WHERE NOT misfit_measure
),
refreshed_links AS (
    FROM accepted_links UNION FROM movie_genre
),
refreshed_facts AS (
    FROM accepted_facts
    UNION ALL FROM movie_daily_stat ANTI JOIN accepted_facts USING (movie_id, snapshot_date)
),
known_facts AS (
    FROM movie_daily_stat JOIN movie USING (movie_id)
),
genre_facts AS (
    FROM movie_daily_stat JOIN movie_genre USING (movie_id) JOIN genre USING (genre_id)
),
movie_genre_names AS (
    SELECT DISTINCT movie_id, genre_name FROM movie_genre JOIN genre USING (genre_id)
),
last_facts AS (
    SELECT *, ntile(4) OVER (ORDER BY vote_count NULLS LAST, movie_id) AS vote_count_quartile
    FROM (FROM movie_daily_stat QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY movie_id))
),
numbered_facts AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS date_no FROM movie_daily_stat
),
chart AS (
    SELECT *, lag(daily_rank) OVER (PARTITION BY movie_id ORDER BY snapshot_date) AS previous_day_rank,
           previous_day_rank - daily_rank AS rank_change
    FROM (
        SELECT *, rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST) AS daily_rank,
               row_number() OVER (
                   PARTITION BY snapshot_date ORDER BY popularity DESC NULLS FIRST, movie_id
               ) AS list_position
        FROM known_facts
    )
),
snippets AS (
    SELECT movie_id, coalesce(length(overview) > 160, false) AS was_cut,
           if(was_cut, regexp_replace(left(overview, 160), ' [^ ]*\z', '') || '…', coalesce(overview, '')) AS snippet
    FROM movie
),
digests AS (
    SELECT snapshot_date, leader_id, poster_path,
           if(length(uncut) > 1024, regexp_replace(left(uncut, 1024), ' [^ ]*\z', '') || '…', uncut) AS caption
    FROM (
        SELECT snapshot_date, movie_id AS leader_id, poster_path, concat(
            E'🎬 <b>Today''s Movie Digest</b>\n\n<b>#1 Trending:</b> ', title,
            E'\n<i>' || nullif(snippet, '') || '</i>',
            E'\n\n<b>🔥 Also Trending</b>', runners_up,
            E'\n\n<b>📈 Biggest Movers</b>' || movers,
            E'\n\n<b>🏆 Top Genre Today:</b> ' || genre_name || ' (avg popularity '
                || coalesce(mean::VARCHAR, 'None') || ')'
        ) AS uncut
        FROM chart JOIN snippets USING (movie_id)
        LEFT JOIN (
            -- A tie is rounded toward zero when that gives the even digit.
            SELECT snapshot_date, string_agg(concat(
                E'\n', list_position, '. ', title, ' (',
                coalesce(if(abs(popularity) % 0.2 = 0.05, trunc(popularity, 1), round(popularity, 1))
                         ::DECIMAL(18, 1)::VARCHAR, 'None'), ')'
            ), '' ORDER BY list_position) AS runners_up
            FROM chart WHERE list_position BETWEEN 2 AND 5 GROUP BY snapshot_date
        ) USING (snapshot_date)
        LEFT JOIN (
            SELECT snapshot_date, array_to_string(list(
                concat(E'\n• ', title, ' (+', rank_change, ' spots)') ORDER BY rank_change DESC, movie_id
            )[:3], '') AS movers
            FROM chart WHERE rank_change IS NOT NULL GROUP BY snapshot_date
        ) USING (snapshot_date)
        LEFT JOIN (
            SELECT snapshot_date, genre_name,
                   round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 1) AS mean
            FROM genre_facts SEMI JOIN movie USING (movie_id) GROUP BY snapshot_date, genre_name
            QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY mean DESC NULLS FIRST, genre_name) = 1
        ) USING (snapshot_date)
        WHERE list_position = 1
    )
)
