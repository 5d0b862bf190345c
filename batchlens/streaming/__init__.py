"""Structured Streaming jobs: incremental ingest, running counts, windows.

* :mod:`~batchlens.streaming.ingest` - log CSV files loaded as they land
* :mod:`~batchlens.streaming.counts` - running level/month and keyword counts
* :mod:`~batchlens.streaming.windows` - hourly event-time windows with a watermark
* :mod:`~batchlens.streaming.incidents` - errors grouped into incidents per host
"""
