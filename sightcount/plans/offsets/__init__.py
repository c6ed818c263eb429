"""Topic offsets and consumer group progress."""
