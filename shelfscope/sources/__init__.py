from .schemas import SCHEMAS, MONEY
from .tables import TABLES, Sources, load_source

__all__ = ["SCHEMAS", "MONEY", "TABLES", "Sources", "load_source"]
