"""Metrics over the order and courier feeds, implemented as DataFrame transformations."""
