"""End-to-end batch jobs that take paths, write their outputs and return a report."""
