SELECT unnest(['not_empty', 'unique_keys', 'null_keys', 'null_temperature', 'temperature_range'])
           AS check_name,
       unnest([row_count, repeated_keys, null_key_rows, null_temperatures, impossible_temperatures])
           AS observed,
       row_count AS total,
       unnest([row_count > 0, repeated_keys = 0, null_key_rows = 0,
               null_temperatures * 20 < row_count, impossible_temperatures = 0]) AS passed
FROM (SELECT coalesce(sum(COLUMNS(* EXCLUDE (city))), 0)::BIGINT FROM $city_check_counts)
