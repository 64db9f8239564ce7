"""Readers and writers for landed feeds and staged files."""
