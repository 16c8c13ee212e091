"""Preparation of text corpora for training language models.

==================== ======================================================================
``secret_scan``      Finds and redacts credentials, scanning each unique text once per rule
``warc``             Writes and reads web archives; ``capture_index`` sorts their captures
``chat``             Renders a dialogue once from each participant's perspective
``sharding``         Shuffles rows uniformly into shards of exact sizes
``lm_scoring``       Scores documents with a recurrent language model
``embedding_dedup``  Groups near-duplicate vectors by cosine similarity
``language_id``      Identifies languages by rank-order profiles
``packing``          Packs tokenized documents into training sequences
``simhash``          Groups near-duplicate texts by SimHash fingerprint
``decontamination``  Finds benchmark passages using the ``inverted_index``
==================== ======================================================================

Operators read only the input columns they are given, so extra columns never collide with their
internal ones. Intermediate results are stored as tables under ``spark.checkpoint.dir``. Nothing
else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
