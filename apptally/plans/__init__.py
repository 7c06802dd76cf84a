"""Runnable queries: read the tables below a base folder and apply operators."""
