"""Structured Streaming implementations of the jobs.

No watermark is used: reports can arrive arbitrarily late and must not be dropped. State is therefore retained
indefinitely in RocksDB and kept as small as each job allows, such as a 16-byte fingerprint per distinct event.
"""
