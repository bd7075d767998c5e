"""Job entry points. Each takes `(spark, data_dir)`, runs the job end to end and returns its result.

`data_dir` follows the layout described in `sources.datasets`. Jobs that write tables use a scratch
workspace. Each module has a companion `<module>_sql.py` with an independent reference implementation
in DuckDB SQL, and the tests compare the two.
"""
