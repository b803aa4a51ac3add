"""clickpulse: clickstream and order analytics as Spark DataFrame jobs.

The package is a set of plain functions that take and return DataFrames:

* ``sources``   read tables, message-queue records, text and CSV logs;
* ``functions`` column expressions for text, time, JSON and Base64 work;
* ``operators`` reusable DataFrame operators (windows, ranking, running
  aggregates, distinct counts, routing, sequence detection, audits);
* ``sinks``     replay-safe writers to tables, key-value, hash, wide-column
  and relational stores;
* ``streaming`` Structured Streaming forms of the jobs;
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions and classes of this package that run on executors (partition
# writers, stateful processors) are shipped with the task by value, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
