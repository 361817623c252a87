"""Structured Streaming jobs that keep staging, warehouse and reports current as files arrive."""
