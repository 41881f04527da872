from pyspark.sql import functions as F

from airshed.sources import archive


def test_rows_are_staged_with_the_station_of_their_file(spark, tmp_path):
    def row(path_station, own_station, parameter="pm25"):
        path = f"locationid={path_station}/year=2024/month=01/a.csv.gz"
        return (own_station, 1, "A", "2024-01-01T00:00:00-08:00", 37.5, -122.0, parameter, "µg/m³", 1.0, path)

    schema = "location_id long, sensors_id long, location string, datetime string, lat double, lon double, parameter string, units string, value double, source_file string"
    rows = spark.createDataFrame([row(1, 9), row(1, 1), row(1, 1), row(2, 1), row(1, 1, "pm10")], schema)
    rows = rows.selectExpr("*", "timestamp'2024-01-02' as landed_at")
    status = spark.createDataFrame([(1, "ok"), (2, "failed")], "location_id long, status string")
    staged = archive.stage_readings(rows, status, str(tmp_path / "staged"))
    assert sorted(r.location_id for r in staged.collect()) == [1, 1, 9]
    assert staged.columns == archive.READING_COLUMNS
    # Only the landings that are listed, each row once.
    files = rows.select("source_file", "landed_at").distinct()
    later = rows.withColumn("landed_at", rows.landed_at + F.expr("interval 1 day"))
    staged = archive.stage_readings(rows.union(later), status, str(tmp_path / "listed"), files)
    assert sorted(r.location_id for r in staged.collect()) == [1, 1, 9]
