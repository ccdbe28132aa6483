"""Maintenance, summaries and patient-level analysis of the long-term vitals history."""
