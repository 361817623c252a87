"""Persisted customer, craftsman and marketplace reports, and the jobs that refresh them."""
