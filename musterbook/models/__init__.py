"""Models for planning and prioritizing review work."""
