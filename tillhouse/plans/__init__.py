"""Query functions that take ``(spark, data_dir)`` and run a job or report on the raw tables in that directory."""
