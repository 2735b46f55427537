"""Balances and reports kept current while transactions (or drops) arrive as a stream."""
