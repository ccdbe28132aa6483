"""Sustained fevers and other threshold alerts, with their clinical context."""
