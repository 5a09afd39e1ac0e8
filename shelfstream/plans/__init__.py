"""Named queries, one package per domain.

Each package's `queries` module defines functions that take `(spark, data_dir)`, read tables from the data folder
and return a DataFrame. Queries that write also accept an `output` folder: rerunning with the same folder resumes
or overwrites, and omitting it uses a scratch folder. A query's `.sql` file defines its expected result in
DuckDB, independently of the Spark code.
"""
