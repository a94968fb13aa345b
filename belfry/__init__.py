"""Belfry: a membership, attendance and engagement warehouse for church networks, on Spark."""

from belfry.plans.warehouse import Warehouse, publish_tables
from belfry.session import build_session
from belfry.settings import Settings
from belfry.sources.ledgers import Ledger
from belfry.sources.tables import Table
from belfry.staging.views import publish_views

__all__ = [
    "Ledger",
    "Settings",
    "Table",
    "Warehouse",
    "build_session",
    "publish_tables",
    "publish_views",
]
