"""Writers: tables through Spark's DataFrame writer, single files through tasks."""
