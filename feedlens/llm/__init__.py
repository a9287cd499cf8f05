"""Operators that turn a raw text corpus into training data for language models.

Filtering: ``language_id``, ``url_filter``, ``license_scan``.
Deduplication: ``exact_dedup``, ``line_dedup``, ``jaccard_join``, ``embedding_dedup``.
Training order: ``token_counts``, ``mixing``, ``packing``.

``queries`` applies each operator to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
