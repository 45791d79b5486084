"""starloom: a Spark-native loader for a pet-shop sales warehouse.

Flat sale records arrive as CSV files in a drop folder or as JSON envelopes on a
topic.  starloom decodes them, derives deterministic hash keys, validates and
types every target row, sets refused rows aside, merges seven dimensions by
overwrite or keep-first rules and appends facts, with the same DataFrame code
for batch runs and Structured Streaming.
"""

__version__ = "0.1.0"
