"""Spark jobs for bedside-monitor telemetry: ingest, dashboards, alerts and risk models."""
