WITH hourly AS (SELECT * FROM silver_readings) SELECT * FROM $daily_figures
