"""What every job needs from the cluster: shared folders, size limits and concurrency."""
