"""Streaming jobs that update results incrementally instead of recomputing them."""
