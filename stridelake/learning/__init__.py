"""ML models for tracker data: calories, step forecasts, churn, segmentation and fault detection."""
