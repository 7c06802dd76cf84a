"""Column expressions shared by the jobs: time windows, JSON payloads, maps."""
