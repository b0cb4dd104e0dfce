"""Scoring, segmentation and forecasting models. Models with a cut-off date train only on earlier data."""
