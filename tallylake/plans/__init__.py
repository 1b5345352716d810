"""Jobs that load and maintain the lake: landing, silver, gold, end-to-end runs and merges."""
