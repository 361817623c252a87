"""Multi-job pipelines: the scheduled run, catch-up runs and restart simulations."""
