"""Staff absence auditing on Spark.

The audit finds unexcused time-clock absences that are missing from the personnel ledger, assigns
each to a region, flags those within a leave period and writes the result as a report.
"""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python functions that run inside tasks, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
