"""Readers of the graph tables and text edge lists, and writers of results."""
