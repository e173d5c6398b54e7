"""Composed jobs and ready-made queries over topic archives and tables."""
