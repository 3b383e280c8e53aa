"""Structured Streaming jobs that incrementally update result tables as files arrive.

No watermarks are used: data can be loaded at any time after extraction, so late rows are never dropped.
"""
