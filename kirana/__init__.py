"""Back-office analytics for a GST-registered grocery shop, built on PySpark.

Every operator takes DataFrames (or a :class:`~kirana.sources.tables.ShopTables`
bundle) and returns DataFrames; money is exact decimal arithmetic throughout.
"""

from kirana.session import build_session, scratch_location
from kirana.sources.tables import ShopTables, load_tables

__all__ = ["ShopTables", "build_session", "load_tables", "scratch_location"]
