"""Where stored tables live."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shoplens.sources.snapshots import output_root


@pytest.mark.parametrize("master", ["local[4]", "spark://head:7077", "yarn"])
@pytest.mark.parametrize("warehouse", ["/mnt/shared/tables", "file:/mnt/shared/tables", "s3a://shop/tables"])
def test_tables_live_in_the_warehouse_on_any_cluster(master, warehouse):
    conf = {"spark.sql.warehouse.dir": warehouse}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, *default: conf.get(key, *default)), sparkContext=SimpleNamespace(master=master))
    assert output_root(session) == f"{warehouse}/shoplens"
