"""Feed normalization rules on lines built here, and the CSV round trip."""

from pyspark.sql import functions as F
from telemask.sources import feed

COLS = ["line_id", "id", "serialNumber", "sensorType", "model", "userId", "location", "unitModel", "status",
        "lastUpdated", "batteryLevel", "connectivity", "manufacturer", "firmwareVersion", "createdAt",
        "updatedAt", "extra_cells"]


def line(i, **over):
    # Cells made up for the test.
    c = dict(line_id=i, id='"s"', serialNumber="n", sensorType="temperature", model="", userId="u",
             location=" 1 A ", unitModel=' "{"Temperature":{"value":20.5}}" ', status="", lastUpdated=" 12 ",
             batteryLevel='" 40.0 "', connectivity="online", manufacturer="", firmwareVersion='""',
             createdAt="", updatedAt="-3", extra_cells=None)
    c.update(over)
    return tuple(c[k] for k in COLS)


CASES = [
    (line(1), None),
    (line(2, updatedAt=None), "cell_count"),
    (line(3, extra_cells='"x"'), "cell_count"),
    (line(4, batteryLevel="12,5"), "number"),
    (line(5, lastUpdated="1.5"), "number"),
    (line(6, batteryLevel="n/a"), "number"),
    (line(7, sensorType="Temperature"), "sensor_type"),
    (line(8, unitModel="{bad"), "unit_model"),
    (line(9, unitModel="[]"), "unit_model"),
    (line(10, unitModel='{"Temperature":null}'), "unit_model"),
    (line(11, unitModel='{"Temperature":{"value":null}}'), "unit_model"),
    (line(12, unitModel='{"Temperature":{"unit":5}}'), "unit_model"),
    (line(13, unitModel='{"Humidity":{"value":1}}'), None),
    (line(14, unitModel="{}"), None),
    (line(15, sensorType="motion", unitModel='{"Motion":{"timestamp":1.5}}'), "unit_model"),
    (line(16, batteryLevel="1e2"), None),
]


def test_rules_and_first_reason(spark):
    df = spark.createDataFrame([c for c, _ in CASES], ", ".join(f"{c} {'bigint' if c == 'line_id' else 'string'}"
                                                                 for c in COLS))
    judged = {r.line_id: r for r in feed.normalize_feed_lines(df).collect()}
    for cells, reason in CASES:
        assert judged[cells[0]].reason == reason, cells[0]
    r = judged[1]
    assert r.id == "s" and r.model == "" and r.status == "" and r.location == " 1 A "
    assert r.lastUpdated == 12 and r.createdAt == 0 and r.updatedAt == -3 and r.batteryLevel == 40.0
    assert r.manufacturer is None and r.firmwareVersion is None
    assert r.unitModel.Temperature.value == 20.5 and r.unitModel.Temperature.unit == "C"
    assert r.unitModel.AirQuality is None
    assert judged[13].unitModel.Temperature.value == 0.0
    assert judged[16].batteryLevel == 100.0


def test_accepted_and_rejected_partition_the_feed(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/csv_readings.parquet")
    judged = feed.normalize_feed_lines(lines)
    acc, rej = feed.accepted(judged), feed.rejected(judged)
    assert acc.count() + rej.count() == lines.count()
    assert acc.join(rej, "line_id").count() == 0


def test_large_exports_are_split_into_files(spark, small_dir, tmp_path, monkeypatch):
    from telemask.sources import csv_text
    monkeypatch.setattr(csv_text, "ROWS_PER_FILE", 100)
    cells = csv_text.export_cells(spark.read.parquet(f"{small_dir}/sensor_readings.parquet").limit(450).coalesce(1))
    csv_text.write_feed_files(cells, str(tmp_path / "csv"))
    files = csv_text.read_feed_files(spark, str(tmp_path / "csv")).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [50, 100, 100, 100, 100]


def feed_cells(**changed):
    cells = {"id": "sensor-1", "serialNumber": "SN-0001", "sensorType": "light", "model": "LM", "userId": "user-1", "location": "1 Elm Way",
             "unitModel": '{"LightIntensity":{"value":5.0,"unit":"lux"}}', "status": "active", "lastUpdated": "7", "batteryLevel": "50",
             "connectivity": "offline", "manufacturer": "Norvik", "firmwareVersion": "1", "createdAt": "3", "updatedAt": "4"}
    return cells | changed


def test_each_column_with_a_default_may_be_absent(spark):
    from telemask.sources import feed
    expected = {"status": "active", "connectivity": "online", "lastUpdated": 0, "createdAt": 0, "updatedAt": 0,
                "batteryLevel": None, "manufacturer": None, "firmwareVersion": None}
    for name, value in expected.items():
        cells = feed_cells(line_id="1")
        del cells[name]
        row = feed.normalize_feed_lines(feed.with_default_columns(spark.createDataFrame([cells]))).first()
        assert row["reason"] is None and row[name] == value, name


def test_the_last_of_repeated_json_members_counts(spark):
    from telemask.sources import feed
    cells = feed_cells(line_id="1", unitModel='{"LightIntensity":{"value":1.0,"value":2.0,"unit":"lux"}}')
    row = feed.normalize_feed_lines(spark.createDataFrame([cells])).first()
    assert row["reason"] is None and row["unitModel"]["LightIntensity"]["value"] == 2.0


def test_files_with_different_headers_are_not_read_by_position(spark, tmp_path):
    import pytest
    from telemask.sources.csv_text import read_feed_files
    (tmp_path / "a.csv").write_text("id,location\nsensor-1,here\n")
    (tmp_path / "b.csv").write_text("location,id\nthere,sensor-2\n")
    with pytest.raises(Exception, match="header"):
        read_feed_files(spark, str(tmp_path)).collect()
