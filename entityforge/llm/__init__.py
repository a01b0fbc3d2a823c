"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Reporting operators read only their
documented columns. Operators that filter or reorder rows pass all input columns through unchanged,
except that an added column replaces an existing one of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
