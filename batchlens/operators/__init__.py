"""DataFrame -> DataFrame operators, grouped by the data they work on.

* :mod:`~batchlens.operators.numbers` - totals, roots and statistics of numbers
* :mod:`~batchlens.operators.logs` - log level, token and month reports
* :mod:`~batchlens.operators.keywords` - keyword counts, rankings, stop words
* :mod:`~batchlens.operators.exams` - exam filters, pass flags, score statistics
* :mod:`~batchlens.operators.visits` - visit tallies joined with users
* :mod:`~batchlens.operators.events` - what users do on a site
* :mod:`~batchlens.operators.subtitles` - timed captions
* :mod:`~batchlens.operators.running` - running totals over groups of any size
* :mod:`~batchlens.operators.sketches` - one-pass approximate answers
* :mod:`~batchlens.operators.ranking` - global and per-group top-k
* :mod:`~batchlens.operators.lookup` - size-checked broadcast of small tables
"""
