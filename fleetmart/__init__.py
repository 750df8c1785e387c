"""A fleet-reliability warehouse for airlines, built on PySpark."""

from fleetmart.session import build_session
from fleetmart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
__version__ = "0.1.0"
