"""Readers for input tables and export files, and storage for results."""
