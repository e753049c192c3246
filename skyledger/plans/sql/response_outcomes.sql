SELECT response_id, city, outcome,
       if(outcome = 'ok', due, 0) AS rows_loaded,
       if(outcome = 'ok', future, 0) AS future_skipped
FROM $assessed_responses
