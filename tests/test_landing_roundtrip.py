"""Landing CSV export: an exact round trip of the text rows."""

import os

from pyspark.sql import functions as F

from noctua.plans.landing import export_landing_csv
from noctua.schema import LANDING_NAMES
from noctua.sources import landing
from noctua.sources.landing import read_landing_csv, read_ticket_landing, write_landing_csv
from tests.conftest import normalise


def _as_read_back(df):
    # An empty string may come back as NULL; compare with that folded in.
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in LANDING_NAMES])


def test_export_reads_back_same_rows(spark, small_root):
    back = export_landing_csv(spark, small_root)
    original = read_ticket_landing(spark, small_root)
    assert back.columns == LANDING_NAMES
    assert normalise(_as_read_back(back).collect()) == normalise(_as_read_back(original).collect())


def test_awkward_text_survives(spark, scratch):
    # Made-up values for the test: quotes, commas, line breaks, accents, spaces.
    row = {c: None for c in LANDING_NAMES}
    row.update(ticket="TKT-000001", avances='dijo "ok", luego\nsalió', ciudad="Río Escondido",
               tecnologia="Gpon ", region=" CAPITAL", impacto="")
    df = spark.createDataFrame([tuple(row[c] for c in LANDING_NAMES)],
                               ", ".join(f"{c} string" for c in LANDING_NAMES))
    path = os.path.join(scratch, "awkward_csv")
    write_landing_csv(df, path)
    write_landing_csv(df, path)
    back = read_landing_csv(spark, path).collect()
    assert len(back) == 1
    got = back[0].asDict()
    assert got["avances"] == 'dijo "ok", luego\nsalió'
    assert got["ciudad"] == "Río Escondido"
    assert got["tecnologia"] == "Gpon "
    assert got["region"] == " CAPITAL"
    assert got["impacto"] in ("", None)
    assert got["olt"] is None


def test_csv_files_stay_small(spark, small_root, scratch, monkeypatch):
    monkeypatch.setattr(landing, "ROWS_PER_FILE", 100)
    write_landing_csv(read_ticket_landing(spark, small_root), f"{scratch}/small_files")
    back = read_landing_csv(spark, f"{scratch}/small_files")
    sizes = [r["count"] for r in back.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert max(sizes) == 100 and sum(sizes) == read_ticket_landing(spark, small_root).count()
