"""pvsweep: fleet-scale cleaning and quality assessment of solar-plant telemetry on Spark.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``site_id``; plant and
input metadata are ordinary joined tables, so one job covers a whole fleet without a
driver-side loop over plants or inputs.
"""

__version__ = "0.1.0"
