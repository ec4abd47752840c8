"""Sales reports. Most take deals enriched with their metrics, either recomputed or read from storage."""
