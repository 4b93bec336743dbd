"""Readers for input tables and extracts, and storage for job outputs."""
