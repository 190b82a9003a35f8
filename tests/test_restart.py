"""A stopped build leaves nothing half-published, and the rerun completes cleanly."""

from pricestar.plans.warehouse import Warehouse, full_refresh
from pricestar.sources.tables import price_assessments


def test_rerun_after_stopped_build(spark, small_dir):
    wh = Warehouse(spark, "t_restart")
    staged = price_assessments(spark, small_dir)
    first = full_refresh(wh, staged)
    # A stopped run: one table written under a new version, never published.
    orphan = wh.write_version("fact_price", staged.limit(3).select("key"), "20990101000000_deadbeef")
    assert wh.table("fact_price").count() == first["fact_price"]
    second = full_refresh(wh, staged)
    assert second == first
    names = {t.name for t in spark.catalog.listTables("t_restart")}
    assert orphan.split(".")[1] not in names
    assert sum(1 for n in names if n.startswith("fact_price__")) == 1
