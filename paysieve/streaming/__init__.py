"""Structured Streaming jobs for the payment feed, verdicts and incoming files.

Late messages must never be dropped, so none of these jobs sets a watermark. Their state grows with the
number of messages and is stored off-heap in RocksDB.
"""
