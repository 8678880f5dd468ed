"""Readers and writers for the raw feed, registries and result tables."""
