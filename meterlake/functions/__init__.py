"""Shared column expressions for exact monetary arithmetic, wall-clock time and labels."""
