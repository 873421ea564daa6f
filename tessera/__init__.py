"""tessera: ledger, access-log and sensor analytics as Spark DataFrame functions.

The package is organised by role:

* ``tessera.functions`` - column expressions (money, people, access-log fields, UTC time).
* ``tessera.operators`` - DataFrame -> DataFrame building blocks (ledger statistics,
  holder selection, joins that stay balanced under hot keys, time-window statistics,
  top-k reports, access-log parsing and cleaning).
* ``tessera.sources`` - table readers with declared schemas, CSV/Parquet files, the
  day-partitioned log archive and reproducible synthetic ledgers.
* ``tessera.plans`` - the named analyses and file-to-file jobs, each a function of
  ``(spark, tables_dir)``.
* ``tessera.streaming`` - the same analyses kept current over Structured Streaming.

Every function builds a lazy plan; only writers and explicit jobs run Spark actions.
"""

__version__ = "0.1.0"
