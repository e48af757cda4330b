"""Readers for the input tables and file formats, and writers for results."""
