"""Business reports on the course catalogue."""
