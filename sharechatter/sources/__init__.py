"""Readers and writers: listing files, JSON Lines archives, feeds, the store and relational databases."""
