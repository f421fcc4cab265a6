"""Ready-made jobs over the HR tables. Each job is a function of (spark, data_dir)
returning a DataFrame; ``data_dir`` holds one ``<table>.parquet`` per table."""
