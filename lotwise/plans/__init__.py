"""Jobs: each takes a session and the folder holding the input tables and returns
a DataFrame, composing the operators.  Reference SQL (DuckDB dialect) sits
beside the jobs it describes, as ``*_SQL`` constants."""
