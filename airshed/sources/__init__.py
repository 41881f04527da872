"""Sources and sinks: archive rows, catalog, provider responses, stored tables."""
