"""Readers and writers for trip files, the message log and stored tables."""
