"""Batch analytics on Spark for logs, subtitle text and tabular records.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
``Column -> Column`` helpers (``functions``), readers and writers
(``sources``), end-to-end jobs that read a folder of tables and write their
results (``plans``) and Structured Streaming versions of the running counts
(``streaming``). Every operator declares its plan with the DataFrame API and
leaves the physical strategy to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
