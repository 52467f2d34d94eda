"""Operators that turn raw web text into training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries`` applies
them to the tables of a source folder. Nothing else in the library imports this package.

Functions of this package travel to the executors with the tasks that call them, so the
package needs to be installed only where jobs are started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
