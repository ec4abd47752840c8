"""Forecasts, classifiers, segments and recommendations, trained on closed deals and hand-labelled text."""

from datetime import datetime

# Cutoff for a time-based split that mirrors production use: train on records created before it, test on the rest.
DEFAULT_TRAIN_BEFORE = datetime(2025, 1, 1)
