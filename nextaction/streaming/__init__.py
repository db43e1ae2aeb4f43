"""Long-running decision services over streams, with checkpointed progress."""
