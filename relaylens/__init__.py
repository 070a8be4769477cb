"""Spark analytics for events delivered by the relays of an open social network.

Two terms are used throughout the library. A *sighting* is one source row: an event as delivered
by one relay. An *event* is the single record left after deduplicating its sightings.
"""

from relaylens.session import start_session
from relaylens.settings import Settings
from relaylens.sources.flatten import flatten
from relaylens.sources.tables import read_raw, read_sightings
from relaylens.storage.scratch import clearing_steps

__all__ = [
    "Settings",
    "clearing_steps",
    "flatten",
    "read_raw",
    "read_sightings",
    "start_session",
]
