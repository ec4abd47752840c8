"""Per-deal communication metrics, stored in the ``deal_patterns`` table."""
