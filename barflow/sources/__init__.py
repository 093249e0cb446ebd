"""Readers for the raw feeds, the delivery log and the side tables."""
