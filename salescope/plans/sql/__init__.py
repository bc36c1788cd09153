"""DuckDB statements that state what a job returns, one ``<job>.sql`` file each.

The statements read views named ``deal_rows``, ``crm_calls`` and
``geo_deals`` over the raw exports; the test suite compares each job with its
statement. A statement whose first line says ``-- after FILE`` goes on from the
common tables that FILE defines.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    folder = resources.files(__name__)
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            text = item.read_text()
            if text.startswith("-- after "):
                head, text = text.split("\n", 1)
                text = (folder / head.removeprefix("-- after ")).read_text() + text
            out[item.name[:-4]] = text
    return out
