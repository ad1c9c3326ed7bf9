"""Readers and writers for file formats, CSV extracts, stored table sets and scratch space."""
