"""Results do not depend on the session time zone (all times are zoneless)."""

from ledgerlake.plans import  metrics
from tests.conftest import data_dir

QUERIES = [
    metrics.daily_global_metrics,
    metrics.monthly_global_metrics,
]


def test_same_rows_in_two_zones(spark):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results[zone] = [sorted(map(str, q(spark, folder).collect())) for q in QUERIES]
        assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
