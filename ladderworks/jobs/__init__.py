"""Batch jobs that write output: publishing messages, loading the store and refreshing dashboards."""
