"""Stateful request-log jobs: quotas in batch and as streams, and streaming admission."""
