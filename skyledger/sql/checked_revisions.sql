-- The newest rows of "revisions", or none if they fail the silver checks.
SELECT * FROM $newest_revisions
QUALIFY count(*) FILTER (temperature_c IS NULL) OVER () * 20 < count(*) OVER ()
    AND bool_and(temperature_c BETWEEN -90 AND 60) OVER ()
