"""Machine learning models for calibration, forecasting, ratings, text and name matching."""
