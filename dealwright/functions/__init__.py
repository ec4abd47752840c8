"""Native column expressions for source value parsing, time arithmetic, ratios, tokenization and stemming."""
