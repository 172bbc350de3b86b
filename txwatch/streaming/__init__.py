"""Structured Streaming jobs: silver, features and scores kept current as
bronze records arrive."""
