"""Structured Streaming triggers of the batch jobs."""

from splitlens.streaming.exposure_index import follow_exposures, read_exposure_index
from splitlens.streaming.refresh import snapshot_refresh

__all__ = ["follow_exposures", "read_exposure_index", "snapshot_refresh"]
