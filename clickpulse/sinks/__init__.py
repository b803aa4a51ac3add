"""Replay-safe writers: keyed tables, key-value, hash, wide-column and relational stores, topics."""
