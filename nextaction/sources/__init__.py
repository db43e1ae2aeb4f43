"""Table readers, stream sources and sinks, and synthetic event generators."""
