"""Manifest files, history files and publication."""

import json
import os
import tempfile
from lunette.sources import files


def test_read_tag_manifest_rejects_only_bad_keys(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "gravures_tags_a.json"), "w") as fh:
        json.dump({"12_x": ["a", "B "], " 7_y": [], "x_1": ["c"], "_3": None, "44": ["d"]}, fh)
    rows = {r.image_id: r for r in files.read_tag_manifest(spark, folder).collect()}
    assert rows["12_x"].verre_id == 12 and rows["12_x"].tags == ["a", "B "]
    assert rows[" 7_y"].verre_id == 7
    assert rows["x_1"].verre_id is None and rows["_3"].verre_id is None
    assert rows["44"].verre_id == 44
    assert {r.batch for r in rows.values()} == {"gravures_tags_a.json"}


def test_missing_history_is_empty(spark):
    assert files.read_history(spark, "/tmp/lunette-no-such-history-folder").count() == 0
