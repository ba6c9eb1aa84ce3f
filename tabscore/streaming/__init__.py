"""Structured Streaming jobs: decode and clean request records, score them with a
saved model, and publish the results."""
