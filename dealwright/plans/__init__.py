"""Load plans: jobs that ingest landed pages into the warehouse and keep its tables consistent."""
