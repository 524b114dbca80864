"""Structured Streaming jobs over landing sale rows."""
