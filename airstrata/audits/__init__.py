"""Data quality checks for each layer, and reconciliation between layers."""
