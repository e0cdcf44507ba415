"""Demand planning and replenishment on Spark.

The package turns raw, messy uniform-issue, return and stock feeds into a
star schema and planning marts: weekly KPIs, size mix, scenario forecasts,
safety stock, reorder points, a ranked purchase plan and operational alerts.

Layout:

* ``functions``  column expressions (trimming, parsing, code lookup, weeks,
  exact rounding) shared by every job;
* ``sources``    raw feed schemas, blanking, and the table store;
* ``operators``  ``DataFrame -> DataFrame`` building blocks and marts;
* ``plans``      job entry points that read the feeds from a folder, compose
  operators, store what they must and return the result;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

from replenish.config import PlanConfig, DEFAULT_CONFIG

__all__ = ["PlanConfig", "DEFAULT_CONFIG"]
__version__ = "0.1.0"
