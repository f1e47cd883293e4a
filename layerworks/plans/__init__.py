"""End-to-end layer jobs (bronze, silver, gold, quality) and the command-line runner."""
