"""Retail analytics on PySpark: sales reports, catalog changes and their audit trail."""

from tillworks.session import build_session
from tillworks.sources.store import Store

__all__ = ["Store", "build_session"]
