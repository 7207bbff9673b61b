"""Models trained on season data: win probability, clustering, recommendations, forecasts, anomaly detection."""
