"""Operators that prepare text, chats and embeddings for language-model training.

The code that runs inside Spark tasks travels with the tasks, so executors
need the third-party libraries but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
