"""Septic shock risk models and the model promotion policy."""
