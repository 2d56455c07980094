"""Operators that prepare training text at corpus scale: filtering, deduplication, tokens, packing, archives."""
