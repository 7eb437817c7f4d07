"""Query plans over the lake's tables: one function of ``(spark, tables_dir)``
per report or job, composed from the operators."""
