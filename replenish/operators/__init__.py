"""``DataFrame -> DataFrame`` operators: cleaning, star schema, marts, reports.

Every operator is lazy: it only declares a plan, so callers can compose
several marts into one job and let Catalyst prune and push down across them.
"""
