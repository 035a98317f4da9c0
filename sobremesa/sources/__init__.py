"""Data sources and sinks."""

from sobremesa.sources.database import Database
from sobremesa.sources.extract import FileSource, Source, open_source
from sobremesa.sources.store import Store

__all__ = ["Database", "FileSource", "Source", "Store", "open_source"]
