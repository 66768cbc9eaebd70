"""Structured Streaming jobs that incrementally update lake tables as trip files arrive."""
