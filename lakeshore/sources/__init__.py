"""Readers: tables, object inventories, listings, file bodies and catalog extracts."""
