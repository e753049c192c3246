WITH hourly AS $newest_landed SELECT * FROM $daily_figures
