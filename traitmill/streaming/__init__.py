"""Streaming jobs over the source tables.

Each run processes the data that has arrived since the previous run in micro-batches, then stops.
Events can be days late and files can arrive out of order. A watermark would silently drop those
rows, so the jobs do not use one. Instead, state for past days is stored in tables, and each batch
reads only the days it affects.
"""

from traitmill.streaming.abandoned_carts import stream_abandoned_carts
from traitmill.streaming.daily_activity import stream_daily_activity
from traitmill.streaming.live_profile import stream_live_profile

__all__ = ["stream_abandoned_carts", "stream_daily_activity", "stream_live_profile"]
