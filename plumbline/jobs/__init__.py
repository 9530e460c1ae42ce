"""End-to-end batch jobs that take input tables and an output directory and return a report."""
