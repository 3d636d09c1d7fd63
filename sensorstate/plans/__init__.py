"""Jobs over a fleet data folder, the sensor type manager, and reference SQL.

``reference_sql(name)`` returns the DuckDB SQL (in ``sql/``) that states what a
job returns, for checking the Spark jobs against an independent engine.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
