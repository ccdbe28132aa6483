"""Validate raw packets and write them to the stores."""
