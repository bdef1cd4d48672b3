"""Parse raw CSV lines, topic messages and update deliveries into typed records."""
