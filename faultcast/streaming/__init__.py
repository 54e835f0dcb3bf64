"""Structured Streaming counterparts of the batch operators, and replay of stored feeds."""
