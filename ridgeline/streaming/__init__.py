"""Structured Streaming jobs and their durable per-window fit state."""
