"""Named queries and jobs.  Each public function takes ``(spark, data_dir)``
(``data_dir`` holds one ``<table>.parquet`` per table) and returns a
DataFrame.  Jobs that write results do so under a fresh folder of the
session's shared ``spark.checkpoint.dir`` and return what they wrote."""
