"""Readers: stored tables, the location registry, API requests and responses."""
