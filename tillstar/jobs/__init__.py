"""The daily pipeline, its stages, and the serving layer that queries its output."""
