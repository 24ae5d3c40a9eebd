"""Readers and decoders for input tables, landed files, export archives, release feeds and the topic feed."""
