"""Machine learning models trained on warehouse data: scoring, estimation, segmentation and forecasting."""
