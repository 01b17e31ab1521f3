"""Streaming versions of the batch jobs. Late data is never dropped, and restarts neither lose nor duplicate rows."""
