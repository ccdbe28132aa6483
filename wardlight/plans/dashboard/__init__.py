"""Live dashboard views and retention for the hot table and the health log."""
