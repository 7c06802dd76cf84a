"""Readers for the stored tables and the live message stream."""
