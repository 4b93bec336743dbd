"""Analyses implemented as DataFrame-to-DataFrame transformations, independent of storage paths."""
