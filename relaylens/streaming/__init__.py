"""Structured Streaming jobs that incrementally update tables from a stream of raw rows.

Relays resend events days later and client timestamps can be years off, so no watermark is safe. These
jobs never drop late data, and their results do not depend on micro-batch boundaries.
"""

from relaylens.streaming.base import StreamJob
from relaylens.streaming.engagement import NoteEngagementStream, TrendingNotesStream
from relaylens.streaming.events import DedupEventsStream, FlatEventsStream
from relaylens.streaming.network import NetworkDailyStream
from relaylens.streaming.profiles import LatestProfilesStream
from relaylens.streaming.sessions import UserSessionsStream
from relaylens.streaming.unfollows import UnfollowsStream

STREAMS: dict[str, type[StreamJob]] = {
    "flat_events": FlatEventsStream,
    "dedup_events": DedupEventsStream,
    "network_daily": NetworkDailyStream,
    "latest_profiles": LatestProfilesStream,
    "unfollows": UnfollowsStream,
    "note_engagement": NoteEngagementStream,
    "trending_notes": TrendingNotesStream,
    "user_sessions": UserSessionsStream,
}
