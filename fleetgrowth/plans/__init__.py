"""Reports and batch jobs over the input tables."""
