"""End-to-end jobs: refreshes, exports, loads, merges and backfills."""
