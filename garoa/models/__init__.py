"""Statistical models: climate normals, diurnal cycles, forecasts, clustering and fault detection."""
