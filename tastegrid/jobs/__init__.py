"""Batch jobs: each takes its input, applies operators and publishes the result to an output directory."""
