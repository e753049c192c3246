WITH revisions AS $parsed_landed, hourly AS $checked_revisions SELECT * FROM $daily_figures
