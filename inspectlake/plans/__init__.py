"""Query jobs. Each ``*_job(spark, data_dir, ...)`` reads the stored tables
under ``data_dir`` and returns the answer as a DataFrame; the DataFrame-level
function beside it does the work and can be reused on any input."""
