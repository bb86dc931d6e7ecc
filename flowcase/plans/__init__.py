"""End-to-end jobs.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame.  Jobs that must leave a table behind (landed
issues, stored reports, registry versions) write it into a fresh run folder
under the shared working folder (``spark.checkpoint.dir``) and return the
stored result read back, which also cuts the lineage for later steps.
"""
