"""riskloom: transaction-risk analytics and training-data preparation on Spark.

The package turns raw e-commerce purchases, card payments and IP-to-country
ranges into cleaned tables, behavioural features, profiling reports and
model-ready training sets.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the whole job and
the work is spread over the cluster.

Layout:

* ``riskloom.sources``   -- table readers, CSV export parsing and CSV sinks
* ``riskloom.functions`` -- column expressions (IPv4 parsing, time arithmetic)
* ``riskloom.operators`` -- cleaning, geolocation, velocity, entity statistics,
  profiling, splitting, encoding, neighbours and oversampling
* ``riskloom.plans``     -- end-to-end jobs over a folder of input tables
* ``riskloom.streaming`` -- Structured Streaming versions of the online jobs
"""

__version__ = "0.1.0"
