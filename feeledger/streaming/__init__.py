"""Incremental jobs on Structured Streaming: fee part files as they land and
ad-fact loads as they arrive."""
