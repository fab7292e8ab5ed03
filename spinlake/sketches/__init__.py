"""Approximate analytics using bounded-size sketches, and deterministic sampling of the log."""
