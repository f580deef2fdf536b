from pyspark.sql import functions as F

from lunette.operators import cleaning


def test_name_fields(spark):
    names = ["Varilux Comfort Short Fit Transitions", "<p>Eyezen XR Physio UVBlue</p>", " Varilux liberty", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, glass_name string")
    got = {r["id"]: r for r in cleaning.parse_lens_names(df).collect()}
    assert tuple(got[0])[1:] == ("Varilux", "PROGRESSIF_PREMIUM", "Comfort", "COURT|ADAPTATIF", 11, 11, "NON", "OUI")
    assert tuple(got[1])[1:] == ("Eyezen", "UNIFOCAL_DIGITAL", "Physio", "STANDARD", 14, 14, "OUI", "NON")
    assert tuple(got[2])[1:] == ("", "STANDARD", "INCONNU", "STANDARD", 14, 14, "NON", "NON")
    assert tuple(got[3])[1:] == ("INCONNU", "STANDARD", "INCONNU", "STANDARD", 14, 14, "NON", "NON")


def test_index_cells(spark):
    cells = {"1,5/1,67": [1.5, 1.67], "1.6 - 1.74": [1.6, 1.74], "1.4/1.9": [1.4, 1.9], "1.6 1.6": [1.6, 1.6],
             "1.6/2.5": [1.6], "1.67 UV": [1.5], "1.6f": [1.5], "pas d'indice": [1.5], "": [1.5], "2.5": [1.5],
             "1,74 / 1,6 / 1,5": [1.74, 1.6, 1.5], "1.6//1.67": [1.6, 1.67]}
    rows = [(i, c) for i, c in enumerate(cells)] + [(len(cells), None)]
    df = spark.createDataFrame(rows, "id long, glass_index string")
    out = cleaning.parse_index_cells(df).orderBy("id", "index_pos").collect()
    got = {}
    for r in out:
        got.setdefault(r["id"], []).append(r["indice"])
    for i, cell in enumerate(cells):
        assert got[i] == cells[cell], cell
    assert got[len(cells)] == [1.5]


def test_material(spark):
    df = spark.createDataFrame([("<p>Orma</p>",), ("orma",), ("Airwear",), (None,), (" ORG ",)], "m string")
    from lunette.functions.lens import standardize_material
    got = [r[0] for r in df.select(standardize_material(F.col("m"))).collect()]
    assert got == ["ORGANIQUE_ORMA", "ORGANIQUE", "POLYCARBONATE_AIRWEAR", "ORGANIQUE", "ORGANIQUE"]
