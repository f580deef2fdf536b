"""Where jobs keep the tables that they write and read back."""

from types import SimpleNamespace

import pytest

from lunette.session import work_root


def _session(master, **conf):
    settings = {"spark.sql.warehouse.dir": "file:/data/warehouse", **{k.replace("_", "."): v for k, v in conf.items()}}
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=SimpleNamespace(get=lambda key, *d: settings.get(key, *d)))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="all executors share"):
        work_root(_session("spark://host:7077"))
    assert work_root(_session("spark://host:7077", spark_checkpoint_dir="file:///shared")) == "file:///shared/lunette"
    assert work_root(_session("local[4]")) == "file:/data/warehouse/lunette"
