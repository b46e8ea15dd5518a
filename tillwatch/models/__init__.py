"""Scoring, segmentation, forecasting and suggestion models built on silver transactions."""
