"""SQL statements of what some jobs return, written for DuckDB over the input tables (each
registered as a view under its table name). They are a second, independent statement of the
rules, used to test the Spark jobs; each lives in ``sql/<job name>.sql`` beside the job's
package (``plans``, ``streaming`` or ``sources``)."""

from __future__ import annotations

from importlib import resources


PACKAGES = ("marksync.plans", "marksync.streaming", "marksync.sources")


def reference_sql() -> dict[str, str]:
    out = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out
