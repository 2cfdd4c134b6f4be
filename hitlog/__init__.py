"""hitlog: web access-log analytics on Spark.

Raw log lines become a bronze table of seven text fields, a cleaned silver
table with a parsed instant and a response class, and gold reports; around
them sit traffic, session, bot and navigation reports, one-pass estimates and
an exactly-once incremental and streaming ingest.  See ``hitlog.jobs`` for
the runnable jobs and the README for an overview.
"""
