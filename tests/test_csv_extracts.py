"""Loading CSV extracts: any column order, exact text, misfit lines aside, wrong headers refused."""

import pytest
from pyspark.sql import types as T

from blotter.sources.tables import SchemaMismatch, load_csv_extracts

SCHEMA = T.StructType().add("code", "integer").add("place", "string").add("seen", "timestamp")


def write(folder, name, text):
    path = folder / name
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_loads_every_order_and_sets_misfits_aside(spark, tmp_path):
    # Made-up lines; "many" is no number.
    write(tmp_path, "a/1.csv", 'code,place,seen\n1," 07 ""x"", \\\n",2020-01-02T03:04:05.000006Z\nmany,here,?\n')
    write(tmp_path, "b/2.csv", 'place,seen,code\n"",?,2\n?,?,?\n')
    loaded = load_csv_extracts(spark, str(tmp_path), SCHEMA)
    rows = {r["code"]: r for r in loaded.rows.collect()}
    assert set(rows) == {1, 2, None}
    assert rows[1]["place"] == ' 07 "x", \\\n' and rows[1]["seen"].microsecond == 6
    assert rows[2]["place"] == "" and rows[None]["place"] is None
    (misfit,) = loaded.misfits.collect()
    assert misfit["file"].endswith("a/1.csv") and misfit["line"].startswith("many,here")


@pytest.mark.parametrize("header", ["code,place", "code,place,when", "code,place,seen,more", "code,code,place"])
def test_refuses_other_headers(spark, tmp_path, header):
    write(tmp_path, "a/1.csv", "code,place,seen\n1,x,?\n")
    write(tmp_path, "a/2.csv", header + "\n")
    with pytest.raises(SchemaMismatch):
        load_csv_extracts(spark, str(tmp_path), SCHEMA)
