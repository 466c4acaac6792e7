"""Sales lists, shipping labels and fulfilment analytics for multi-channel order data."""

from orderloom.session import build_session
from orderloom.sources.stored import read_stored
from orderloom.sources.tables import Tables

__all__ = ["Tables", "build_session", "read_stored"]
