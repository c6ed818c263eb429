"""Array kernels that process bounded amounts of data within a single Spark task."""
