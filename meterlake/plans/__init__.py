"""Batch jobs that build and maintain the lake tables. Each is safe to interrupt and rerun."""
