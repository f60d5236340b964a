"""Models for hourly station data: forecasting, imputation, clustering and fault detection."""
