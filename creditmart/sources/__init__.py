"""Readers for the raw feeds and the partitioned month tables of the mart."""
