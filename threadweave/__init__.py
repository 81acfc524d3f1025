"""threadweave: which conversations lead people to link to a community.

The library turns monthly comment archives into reply graphs, trims each
reply tree to the branches that end in a link to another community, labels
the resulting conversations, groups them by the community they link to and
publishes every group under its key. The serving side reads a stored group
back, finds the exchanges that lead to each link and exports them as graph
tables and DOT text.

Every step is a DataFrame function that runs on stock Spark:

* ``threadweave.sources``   archives, JSON comment records, the keyed store
* ``threadweave.functions`` column expressions: link patterns, months, labels
* ``threadweave.operators`` cleaning, parent walks, components, grouping,
  chains, graph export
* ``threadweave.plans``     whole jobs and reports over the tables
* ``threadweave.streaming`` continuous ingest and running link counts

Functions that run on executors are shipped with the job, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
