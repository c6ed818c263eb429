"""Per-batch counting jobs and their startup, resume and recovery logic."""
