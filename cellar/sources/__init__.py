"""Readers and writers for text, files, documents and table layouts."""
