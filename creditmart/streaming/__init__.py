"""Streaming jobs of the mart: feeds landed and refined as their rows arrive."""
