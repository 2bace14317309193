"""ticketledger: an incremental ticket-sales warehouse built on Spark SQL.

Raw, versioned transaction exports are staged, keyed into entities, turned into
bookings and invoice lines, published as a star schema with effective-dated
currency conversion, and reported on.  Every step is a DataFrame function so
Catalyst plans the whole job; nothing row-by-row runs in Python.
"""

from ticketledger.config import WarehouseConfig, DEFAULT_CONFIG

__all__ = ["WarehouseConfig", "DEFAULT_CONFIG"]
