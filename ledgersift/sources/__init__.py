"""Data sources and sinks: schemas, readers, result directories and versioned tables."""
