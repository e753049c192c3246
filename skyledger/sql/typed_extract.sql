-- The converted gold extract, or no rows if any of them cannot be published.
SELECT * EXCLUDE (fits, given) FROM $converted_extract QUALIFY bool_and(fits) OVER ()
