"""Readers and writers for lists, shards and other stored tables."""
