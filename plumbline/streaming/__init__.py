"""Fault-tolerant Structured Streaming jobs that can stop at any point without losing results."""
