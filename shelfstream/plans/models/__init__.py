"""Prediction, forecasting and clustering models trained on the topic."""
