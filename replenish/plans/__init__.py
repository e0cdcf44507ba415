"""Job entry points: read the feeds of one source folder, build, store, return.

``Marts`` declares every table of the pipeline lazily from one source
folder; the job functions in ``jobs`` pick the table they publish, store
it when the job publishes a table and return the result.
"""

from replenish.plans.marts import Marts

__all__ = ["Marts"]
