"""Jobs: the lake build, marts and reports, checks, exploration and publishing.

Every ``*_job(spark, tables_dir)`` function reads the named input tables from
``tables_dir`` and returns a DataFrame; jobs that store layers write them below
a fresh run folder inside the session's shared folder.
"""
