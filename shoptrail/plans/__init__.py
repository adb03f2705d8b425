"""Ready-to-run plans: each takes `(spark, data_dir)`, reads its input tables and returns a DataFrame.

A plan wires sources, analyses and sinks together with default parameters. Plans that write output accept an
`output_dir`, which defaults to a new folder under `spark.checkpoint.dir`. Where a result can be expressed in
SQL, `sql/<plan>.sql` holds the reference query that the tests validate the plan against.
"""
