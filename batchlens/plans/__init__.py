"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns its result DataFrame. Jobs that produce a lasting
table (keyword tables, reports, word lists) write it under the session's
``spark.checkpoint.dir`` first and return the written table. Beside each job
sits the DuckDB SQL (``*_SQL``) that states the same result, used to check it.

* :mod:`~batchlens.plans.numbers`, :mod:`~batchlens.plans.logs`,
  :mod:`~batchlens.plans.keywords`, :mod:`~batchlens.plans.exams`,
  :mod:`~batchlens.plans.visits`, :mod:`~batchlens.plans.events`,
  :mod:`~batchlens.plans.subtitles` - reports over the tables
* :mod:`~batchlens.plans.ingest` - typed loads of CSV and text files with a
  quarantine for rejected rows
"""
