"""Named jobs: each reads the landed tables under a root folder and returns one result table.

Every job takes ``(spark, root)``; the pieces it is built from are the
operators in :mod:`panelcast.operators` and :mod:`panelcast.sources`.
"""
