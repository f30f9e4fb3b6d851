"""Ready-made jobs and reports over a folder of tables.

Each public function of the modules here takes a session and the folder, and returns a DataFrame.
None changes the folder: those that write do so in a run folder of their own, on copies of the
stored tables. `sql/` states what each returns in plain DuckDB SQL, where SQL can say it.
"""
