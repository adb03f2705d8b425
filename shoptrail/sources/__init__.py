"""Input sources: read the logs and parse raw records into typed rows."""
