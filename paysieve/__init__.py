"""Build training data, graph features and fraud scores from large, imbalanced payment datasets with Spark."""

import sys

from pyspark import cloudpickle

from paysieve.operators.preprocessor import Preprocessor
from paysieve.plans.prepare import Prepared, prepare, prepare_table
from paysieve.roles import Roles
from paysieve.sources.dialect import EXPORTED, Dialect
from paysieve.sources.folders import Folder, Versions

__all__ = [
    "EXPORTED",
    "Dialect",
    "Folder",
    "Prepared",
    "Preprocessor",
    "Roles",
    "Versions",
    "prepare",
    "prepare_table",
]

# Pickle this package by value so executors only need its Python dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
