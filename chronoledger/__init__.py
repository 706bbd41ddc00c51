"""chronoledger: change capture and historically accurate subscription analytics on Spark.

The package turns append-only change logs of a SaaS billing source into
current-state tables, Type 2 history, point-in-time facts, reports and data
checks.  Every operator is a DataFrame -> DataFrame function; I/O lives at the
edges (``sources`` and ``streaming``).

Layout:

* ``specs``      -- the seven source tables, their keys, cursors and types.
* ``functions``  -- Column helpers (cleaning, mappings, dates, keys, parsing).
* ``operators``  -- generic merge, history, join and check operators.
* ``sources``    -- table readers, change extraction, CSV landing and loading.
* ``plans``      -- the staging models, dimensions, facts, reports and checks.
* ``streaming``  -- Structured Streaming ingest and merges.
"""

__version__ = "0.1.0"
