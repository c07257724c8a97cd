"""Streaming jobs built on Structured Streaming with checkpointed, replay-safe sinks."""
