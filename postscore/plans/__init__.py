"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the landed tables of
that folder and returns its result as a DataFrame. Jobs that change the post
table work on a copy under the session's checkpoint folder and return the
table as it stands afterwards."""
