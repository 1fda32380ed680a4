"""Readers and writers for the health tables."""
