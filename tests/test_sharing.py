"""The copy without names: same figures, no original value, one pseudonym per value."""

import pytest
from pyspark.sql import functions as F

from salescope.operators import sharing
from salescope.plans import activity, calls, deals, marketing
from salescope.plans.sharing import shareable_exports
from salescope.sources import read_calls, read_deal_rows
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copy_keeps_every_figure_and_no_name(spark, tmp_path, name):
    source, target = data_dir(name), str(tmp_path)
    copy = shareable_exports(spark, source, target)
    rows = read_deal_rows(spark, source)
    assert copy.columns == rows.columns
    hidden = ["deal_id", "manager", "contact"]
    assert copy.drop(*hidden).exceptAll(rows.drop(*hidden)).count() == 0 and copy.count() == rows.count()
    both = copy.select("row_seq", *[F.col(field).alias(f"new_{field}") for field in hidden]).join(rows, "row_seq")
    for field in hidden:
        pairs = both.select(field, f"new_{field}").distinct().collect()
        assert len({old for old, _ in pairs}) == len({new for _, new in pairs}) == len(pairs)
        assert {old for old, _ in pairs} & {new for _, new in pairs} <= {None}
        assert all((old is None) == (new is None) for old, new in pairs)
    for job in (deals.deal_kpis, calls.call_kpis, marketing.unit_economics):
        assert_same_rows(job(spark, target).collect(), job(spark, source).collect(), job(spark, source).columns)
    score = lambda folder: activity.manager_scorecard(spark, folder).drop("manager")
    assert_same_rows(score(target).collect(), score(source).collect(), score(source).columns)
    linked = lambda folder: read_calls(spark, folder).join(read_deal_rows(spark, folder), "deal_id").count()
    assert linked(target) == linked(source)


def test_numbers_stay_apart_and_depend_on_the_secret(spark):
    ids = spark.range(20_000).select(F.col("id").alias("deal_id")).union(spark.createDataFrame([((1 << 62) - 1,)], "deal_id long"))
    one, other = (sharing.without_names(ids, secret) for secret in ("one", "other"))
    assert one.distinct().count() == 20_001 and one.agg(F.min("deal_id")).first()[0] >= 1 << 62
    assert one.intersect(other).count() == 0
    assert one.exceptAll(sharing.without_names(ids, "one")).count() == 0
    with pytest.raises(Exception, match="no pseudonym"):
        sharing.without_names(spark.createDataFrame([(-1,)], "deal_id long"), "one").collect()
