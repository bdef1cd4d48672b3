"""Models fitted to player statistics."""
