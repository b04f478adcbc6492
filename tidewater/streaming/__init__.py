"""Structured Streaming jobs over message sources with checkpointed progress."""
