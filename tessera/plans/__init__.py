"""Named analyses and jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; jobs that
write files also take output paths. Reference SQL for checking a result lives beside the
function that computes it, as a constant named after what it computes.
"""
