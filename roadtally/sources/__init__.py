"""Batch and streaming readers for the feeds, lookup tables and counter tables."""
