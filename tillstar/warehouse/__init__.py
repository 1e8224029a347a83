"""Definitions and write operations for the nine warehouse tables."""
