"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Unless documented otherwise:

- other columns pass through, but are overwritten by output columns of the same name;
- null text is treated as empty, and text is never truncated;
- a null `doc_id` sorts last;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
