"""Operators that turn web pages and raw documents into training data for language models.

``warc``             read and write web archives
``extraction``       extract the main text of web pages
``quality_rules``    reject documents whose statistics are outliers for their language and source
``classifier``       score documents with a byte-level network
``near_duplicates``  cluster near-duplicate documents
``substrings``       remove passages that already occur in an earlier document
``lines``            remove exact and near duplicates of earlier lines
``decontamination``  detect benchmark items in documents
``mixing``           sample from sources by weight
``sharding``         partition documents into equal-sized shards

Each operator's docstring describes how it handles nulls, empty texts, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
