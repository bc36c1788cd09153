"""Export readers, curated loaders and table writers."""

from salescope.sources.exports import (curate_calls, curate_deal_rows, curate_geo, load_calls,
                                       load_deal_rows, load_geo, read_calls, read_deal_rows,
                                       read_geo)
from salescope.sources.tables import output_root, read_table, write_table

__all__ = [
    "curate_calls", "curate_deal_rows", "curate_geo", "load_calls", "load_deal_rows", "load_geo",
    "output_root", "read_calls", "read_deal_rows", "read_geo", "read_table", "write_table",
]
