"""Structured Streaming jobs over order files landing in a folder, restartable from checkpoints."""
