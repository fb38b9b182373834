"""Statistical models fitted to the archive."""
