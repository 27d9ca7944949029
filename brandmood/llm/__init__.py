"""LLM training data preparation: filtering, deduplication, archiving, tokenization and packing.

The operators take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Unless otherwise noted:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, even if its id is null or duplicated;
- empty input produces empty output;
- other columns never affect the result, whatever their names; output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
