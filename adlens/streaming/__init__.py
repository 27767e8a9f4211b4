"""Structured Streaming form of the campaign master."""

from adlens.streaming.master_stream import read_published_master, start_master_stream

__all__ = ["read_published_master", "start_master_stream"]
