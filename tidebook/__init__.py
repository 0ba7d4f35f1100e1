"""Revenue analytics for subscription businesses, on Apache Spark."""

from tidebook.plans.warehouse import Warehouse
from tidebook.rules import Rules
from tidebook.session import get_session
from tidebook.sources.raw import Extract
from tidebook.sources.store import Store

__all__ = ["Extract", "Rules", "Store", "Warehouse", "get_session"]
