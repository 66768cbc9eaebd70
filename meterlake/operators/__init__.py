"""DataFrame transformations for validation, aggregation, auditing and reporting."""
