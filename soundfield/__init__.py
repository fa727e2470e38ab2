"""soundfield: geolocated noise monitoring as composable Spark DataFrame functions.

The package turns raw sensor messages, topic records and simulated positions into
validated, smoothed and enriched readings, and derives the standing noise reports
(hourly, daily and weekly means, loudest places, longest quiet streak) from one
shared peak view, in batch and with Structured Streaming.

Layout:

* ``functions``  -- column expressions (numeric text, UTC calendar, locality key)
* ``sources``    -- tables, topics, traces, result folders and their sinks
* ``operators``  -- DataFrame -> DataFrame steps (decode, condition, enrich, report)
* ``plans``      -- end-to-end jobs and one callable per named query
* ``streaming``  -- the same jobs as checkpointed streaming queries
"""

__version__ = "0.1.0"
