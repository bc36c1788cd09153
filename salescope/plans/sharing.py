"""A copy of the confidential exports without names."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.sharing import without_names
from salescope.sources import output_root, read_calls, read_deal_rows
from salescope.sources.exports import CALLS_FILE, DEAL_ROWS_FILE
from salescope.sources.tables import write_table


def shareable_exports(spark: SparkSession, data_dir: str, target: str | None = None,
                      secret: str | None = None) -> DataFrame:
    """Write deal rows and calls with pseudonyms to ``target`` and return the deal rows.

    The copy is an export folder of its own, on which every deal, call and
    marketing job gives the same figures. Pass the same ``secret`` again to
    get the same pseudonyms in later copies, and keep it apart from them;
    without one a random secret is used and forgotten. Nothing in ``target``
    is replaced.
    """
    secret = secret or secrets.token_hex(32)
    target = target or output_root(spark, data_dir, "shareable", uuid.uuid4().hex)
    for read, name in ((read_deal_rows, DEAL_ROWS_FILE), (read_calls, CALLS_FILE)):
        write_table(without_names(read(spark, data_dir), secret), f"{target}/{name}", mode="errorifexists")
    return read_deal_rows(spark, target)
