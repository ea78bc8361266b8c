"""Course catalogs on Spark: extraction from captured pages, full-text search and similarity."""

import sys

from pyspark import cloudpickle

from aulario.catalog import Catalog
from aulario.saving import save_record
from aulario.session import build_session
from aulario.sources.store import Store

__all__ = ["Catalog", "Store", "build_session", "save_record"]

# Pickle the helpers that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
