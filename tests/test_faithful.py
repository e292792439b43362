"""Files keep values as they are, and dates don't follow the session's time zone."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.sinks import write_csv_report
from tessera.plans import stores, summaries
from tessera.sources import tables


def test_report_keeps_outer_blanks(spark, scratch):
    write_csv_report(spark.createDataFrame([("  padded ",)], "value string"), f"{scratch}/r")
    assert [r.value for r in spark.read.text(f"{scratch}/r").collect()] == ["  padded "]


@pytest.mark.parametrize("job", [stores.store_openings_by_month, stores.active_stores_asof])
def test_dates_do_not_follow_the_session(spark, small, job):
    found = []
    for zone in ("UTC", "Asia/Shanghai"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append(sorted(map(str, job(spark, small).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_layout_stores_whole_grids(spark, small, scratch):
    summaries.district_layout(spark, small, f"{scratch}/layout")
    assert "center" in spark.read.parquet(f"{scratch}/layout").columns


def test_city_names_are_folded_fully(spark, small, scratch):
    # Made-up city names for the test.
    name = F.element_at(F.array(*map(F.lit, ["STRASSE", " straße", None])), (F.col("poi_id") % 3 + 1).cast("int"))
    tables.poi_info(spark, small).withColumn("city_name", name).write.parquet(f"{scratch}/poi_info.parquet")
    assert {r.city_key for r in stores.city_store_counts(spark, scratch).collect()} == {"strasse", None}
