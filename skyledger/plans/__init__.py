"""Pipeline jobs that load readings from the weather API through to the serving table."""
