"""Structured Streaming jobs whose output is independent of arrival order, micro-batch boundaries and restarts."""

from skerry.streaming.episodes import stream_air_episodes
from skerry.streaming.ingest import stream_air_ingest, stream_traffic_fan_out
from skerry.streaming.market import stream_generation_upsert, stream_load_alignment
from skerry.streaming.summaries import stream_request_ledger, stream_traffic_daily

__all__ = [
    "stream_air_episodes",
    "stream_air_ingest",
    "stream_generation_upsert",
    "stream_load_alignment",
    "stream_request_ledger",
    "stream_traffic_daily",
    "stream_traffic_fan_out",
]
