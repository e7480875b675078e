"""Daily heartbeat (`HB`) and fault (`FC`) counters per vehicle."""
