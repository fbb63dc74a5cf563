"""Sources and sinks for trip data: input datasets, CSV files and stored tables."""
