"""Structured Streaming over the landing area."""

from behaviorhour.streaming.landing import LandingSinks, landing_stream, run_landing_stream

__all__ = ["LandingSinks", "landing_stream", "run_landing_stream"]
