"""Data sources and sinks: tables, the event log and the shared scratch directory."""
