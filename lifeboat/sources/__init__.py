"""Sources: raw CSV exports (as line tables or files) turned into typed passenger rows."""
