"""Statistical models that compute normals, estimates and forecasts from the readings."""
