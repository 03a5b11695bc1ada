"""Table readers, declared schemas, the snapshot store and JDBC connectors."""

from tallyhall.sources.schemas import SCHEMAS
from tallyhall.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
