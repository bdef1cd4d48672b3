"""Structured Streaming jobs. Each writes its results to tables that stay consistent across retries and restarts."""
