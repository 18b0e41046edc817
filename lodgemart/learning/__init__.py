"""Machine learning models trained on warehouse data: risk, pricing, forecasts, segments and recommendations."""
