
import sys

from pyspark import cloudpickle

# Functions of this subpackage travel to Python workers by value: executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
