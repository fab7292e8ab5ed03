"""Listening activity reports computed with exact aggregations."""
