SELECT member.key AS key_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS row_count, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM (FROM movie_objects WHERE origin = 'raw' AND json_type(object) = 'OBJECT') o, json_each(o.object) member
GROUP BY 1, 2
