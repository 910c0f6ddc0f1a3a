"""Models trained on the fact table: regression, forecasting, clustering and anomaly detection."""
