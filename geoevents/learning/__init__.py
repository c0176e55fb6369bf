"""Models for text classification, region clustering, hazard prediction, forecasting and theme extraction."""
