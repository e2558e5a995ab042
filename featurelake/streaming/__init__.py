"""Incremental jobs: ledger roll-ups, clickstream landing, silver and gold upkeep."""

from featurelake.streaming.clickstream import read_landed_clickstream, start_clickstream_landing

__all__ = [
    "read_landed_clickstream",
    "start_clickstream_landing",
]
