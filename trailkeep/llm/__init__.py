"""Text preprocessing for language model training: filtering, deduplication, counting and packing.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless noted
otherwise, they return one row per input row, including duplicates, with all input columns plus the
result columns. A result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
