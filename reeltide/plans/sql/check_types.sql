SELECT id AS raw_id, field AS field_name, movie_id, value::VARCHAR AS bad_value
FROM payload_values WHERE origin = 'raw' AND is_misfit
