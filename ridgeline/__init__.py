"""ridgeline: feature preparation and per-group ridge regression over impression logs on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run on executors (moment partials, solves, merges) are shipped
# with each job, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
