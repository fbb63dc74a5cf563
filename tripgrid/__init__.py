"""Ingestion, reporting and analysis of geolocated trips on Apache Spark."""

import sys

from pyspark import cloudpickle

from tripgrid.functions.grid import BoundingBox
from tripgrid.session import build_session

__all__ = ["BoundingBox", "build_session"]

# Pickle helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
