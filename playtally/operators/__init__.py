"""Reusable DataFrame transformations, independent of storage paths and I/O."""
