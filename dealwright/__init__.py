"""CRM warehouse loading and sales analytics on Apache Spark."""

from dealwright.session import build_session
from dealwright.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
