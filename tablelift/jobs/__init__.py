"""Built-in jobs. Each takes a session and an input directory, and returns a DataFrame.

The input is an export or the output of a previous run, and is never modified. Jobs that write data
take an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`. Jobs that
run steps return the last committed state: if a step rejects the data, the run stops with a
`RunIncomplete` warning and the journal records the reason. `tablelift.migrate` raises instead.

Each module has a companion `<module>_sql.py` with equivalent DuckDB queries used by the tests.
"""
