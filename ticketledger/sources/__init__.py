"""Readers and writers for raw exports, side feeds and warehouse tables."""
