"""Data quality checks on report inputs."""
