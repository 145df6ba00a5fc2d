"""Training corpus preparation: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null id is a valid id and sorts last;
- rows with the same id and text count as one document, and all receive the same result;
- other columns pass through, unless overwritten by a result column of the same name;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
