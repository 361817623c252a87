"""Default timestamps for the predefined queries. The underlying jobs accept any timestamp."""

from datetime import datetime

# Load timestamp, recorded on every row that the load writes.
RUN_TIME = datetime(2025, 1, 21)

# Warehouse high-water mark reached by the previous report refresh.
LAST_REFRESH = datetime(2024, 12, 25)
