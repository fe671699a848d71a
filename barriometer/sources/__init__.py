"""Readers and writers for the file formats of the bronze, silver and gold layers."""
