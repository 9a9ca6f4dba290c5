"""concord: reconcile hospital exports that ought to agree, on Apache Spark.

A clinical system and an administrative system each export the stays and
treatment sessions they know about.  The jobs in this package find the
records one side lacks, the stays whose discharge date is missing and where
it can be recovered, each record's presence across three systems, and the
counters that summarise a run.  Everything is expressed with DataFrame
operators so that Catalyst plans the scans, joins and aggregations.
"""

__version__ = "0.1.0"
