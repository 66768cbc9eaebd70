"""Readers and writers for trip files, the zone CSV, lake tables and scratch storage."""
