"""Streaming jobs that update tables incrementally as logs arrive and resume from their checkpoints."""
