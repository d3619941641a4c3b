"""Readers and writers for the stored datasets."""
