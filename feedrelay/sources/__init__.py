"""Declared schemas, table readers and the writers that land raw inputs."""
