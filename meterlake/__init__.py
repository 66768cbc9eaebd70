"""Validation, aggregation and fleet analytics for taxi meter records on Apache Spark."""
