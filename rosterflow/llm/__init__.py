"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or web pages:
main-text extraction, quality rules, token counting, sequence packing, BPE
encoding, web archives, URL verdicts, exact and near-duplicate removal and
language identification.  ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# task-side code travels with the closures, so executors need no install
cloudpickle.register_pickle_by_value(sys.modules[__name__])
