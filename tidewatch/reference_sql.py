"""Independent DuckDB statements that state what some jobs return.

Each ``<job>.sql`` file sits beside the job's code in ``tidewatch/plans`` and
reads the tables as views named after them; tests compare the Spark job with it.
"""

from __future__ import annotations

import glob
import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "plans")


def load_sql() -> dict[str, str]:
    out = {}
    for path in sorted(glob.glob(os.path.join(SQL_DIR, "*.sql"))):
        with open(path, encoding="utf-8") as fh:
            out[os.path.splitext(os.path.basename(path))[0]] = fh.read()
    return out
