"""Input table sources and their expected schemas."""
