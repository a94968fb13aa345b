"""Identity resolution beyond the bridge: extra passes, overrides, duplicates and unknown people."""
