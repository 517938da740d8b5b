"""Readers for feeds and binary files, and atomic table writers."""
