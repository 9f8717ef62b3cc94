"""cadence: listening-log analytics on Spark.

The package turns raw, tab-separated play logs, a scrobble event feed, a track
catalog, listener profiles and a published session store into the tables a
data team asks for: distinct tracks per listener, play charts, listening
sessions, session documents for a search store, data-quality reports,
sketches, graph and model outputs, and their streaming counterparts.

Layout:

* ``cadence.functions``  column expressions (line splitting, log-time parsing)
* ``cadence.sources``    readers and writers of tables, result sets and stores
* ``cadence.operators``  ``DataFrame -> DataFrame`` building blocks
* ``cadence.plans``      whole jobs: ``(spark, tables_dir) -> DataFrame``
* ``cadence.streaming``  Structured Streaming versions over the event feed
"""

__version__ = "0.1.0"
