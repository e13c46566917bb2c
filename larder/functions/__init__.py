"""Column expressions shared by the jobs: timestamps, JSON payloads, money and keys."""
