"""Weather metrics for dashboards, computed from hourly readings and the daily history."""
