"""flowcase: process-model and issue-tracker analytics on Spark.

The package turns decoded process-model workbooks into ordered test cases,
keeps a registry of catalogued processes, reconciles generated cases with the
live tracker, and flattens nested tracker JSON into reports.  Every operator is
a ``DataFrame -> DataFrame`` function that works across many processes and
issues at once; Spark decides the physical plan.

Layout:

* ``functions``  column expressions (text clean-up, timestamps, issue members)
* ``sources``    scans: tables, tracker fetches, workbooks, pages, payload store
* ``operators``  grid, graph, case, report, registry and reconciliation steps
* ``sinks``      CSV import files, reports, outgoing tracker requests
* ``plans``      end-to-end jobs that read the input tables by name
* ``streaming``  the incremental current-issue state
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
