"""Jobs that keep a warehouse folder up to date. Each is safe to rerun after an interruption."""
