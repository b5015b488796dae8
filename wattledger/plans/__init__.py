"""Jobs that modify a warehouse: load, build, refresh, backfill and maintenance."""
