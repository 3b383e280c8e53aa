-- Each line of a caption as the markup before a value, the value, and the markup after it.
WITH lines AS (
    SELECT snapshot_date, 1 AS section, 0 AS place,
           E'🎬 <b>Today''s Movie Digest</b>\n\n<b>#1 Trending:</b> ' AS opening, title AS value, '' AS closing
    FROM chart WHERE list_position = 1
    UNION ALL SELECT snapshot_date, 2, 0, E'\n<i>', snippet, '</i>'
    FROM chart JOIN snippets USING (movie_id) WHERE list_position = 1 AND snippet <> ''
    UNION ALL SELECT snapshot_date, 3, 0, E'\n\n<b>🔥 Also Trending</b>', '', '' FROM chart WHERE list_position = 1
    UNION ALL SELECT snapshot_date, 3, list_position, concat(E'\n', list_position, '. '), title, concat(
        ' (', coalesce(if(abs(popularity) % 0.2 = 0.05, trunc(popularity, 1), round(popularity, 1))
                       ::DECIMAL(18, 1)::VARCHAR, 'None'), ')')
    FROM chart WHERE list_position BETWEEN 2 AND 5
    UNION ALL SELECT snapshot_date, 4, place, if(place = 1, E'\n\n<b>📈 Biggest Movers</b>', '') || E'\n• ', title,
        concat(' (', if(rank_change < 0, '', '+'), rank_change, ' spots)')
    FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY rank_change DESC, movie_id) AS place
        FROM chart WHERE rank_change IS NOT NULL
    ) WHERE place <= 3
    UNION ALL SELECT snapshot_date, 5, 0, E'\n\n<b>🏆 Top Genre Today:</b> ', genre_name,
        concat(' (avg popularity ', coalesce(mean::VARCHAR, 'None'), ')')
    FROM (
        SELECT snapshot_date, genre_name,
               round(((sum(popularity) * 1000000)::HUGEINT // count(popularity)) * 0.000001, 1) AS mean
        FROM genre_facts SEMI JOIN movie USING (movie_id) GROUP BY snapshot_date, genre_name
        QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY mean DESC NULLS FIRST, genre_name) = 1
    )
),
joined AS (
    SELECT snapshot_date, string_agg(
        opening || replace(replace(replace(value, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || closing, ''
        ORDER BY section, place
    ) AS uncut
    FROM lines GROUP BY snapshot_date
),
shortened AS (
    SELECT *, if(length(uncut) > 1024, regexp_replace(left(uncut, 1024), ' [^ ]*\z', '') || '…', uncut) AS cut FROM joined
)
SELECT snapshot_date, concat(cut, '</' || nullif(regexp_extract(cut, '<([bi])>[^<]*\z', 1), '') || '>') AS caption,
       coalesce(poster_path <> '', false) AS with_photo
FROM shortened JOIN chart USING (snapshot_date) WHERE list_position = 1
