"""Sources and sinks: landed API pages, the Parquet warehouse and JSON exports."""
