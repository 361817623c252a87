"""Star schema warehouse: three dimensions, the order fact table, and their load and repair jobs."""
