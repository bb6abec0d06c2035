"""End-to-end batch jobs, with their settings."""
