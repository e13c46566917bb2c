"""Jobs: each public function takes ``(spark, base_dir)`` (the folder of source tables)
and returns the DataFrame the job produces."""
