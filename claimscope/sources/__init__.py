"""Readers and writers for the book's tables."""
