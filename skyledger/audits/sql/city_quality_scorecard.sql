SELECT *, repeated_keys + null_key_rows + impossible_temperatures = 0
          AND null_temperatures * 20 < row_count AS passed
FROM $city_check_counts
