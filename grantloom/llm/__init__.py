"""Prepare text corpora for language model training: cleaning, deduplication, scoring, mixing and packing.

Nothing else in the library depends on this package. All operators process texts of any length without
truncation and return an empty DataFrame for empty input. Operators that add columns overwrite existing columns
of the same name and pass all other columns through unchanged, regardless of their names.
"""

from pyspark import cloudpickle

import grantloom

# Serialise library code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(grantloom)
