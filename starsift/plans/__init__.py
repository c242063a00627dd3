"""Skew-resistant query patterns for data in which one bank, review id or word accounts for a large share of rows."""
