"""Readers with declared schemas for landed tables, message topics and listing files."""
