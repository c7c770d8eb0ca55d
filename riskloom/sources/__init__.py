"""I/O for input tables, raw files, job outputs, the run log and the model registry."""
