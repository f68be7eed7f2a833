"""Physical plans: what reaches the scan, where shuffles and Python appear."""

from telemask.plans import fleet, privacy


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_anonymization_is_one_projection_without_python_or_shuffle(spark, small_dir):
    from telemask.operators.anonymize import anonymize_readings
    p = plan(anonymize_readings(spark.read.parquet(f"{small_dir}/sensor_readings.parquet")))
    assert "Exchange" not in p
    assert "Python" not in p and "ArrowEval" not in p
    assert "sha2" in p and "rand(" in p


def test_anonymization_does_not_shuffle(spark, small_dir):
    from telemask.plans import privacy
    plan = privacy.anonymize_readings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_reports_prune_columns_and_push_filters(spark, small_dir):
    p = plan(fleet.user_active_devices(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in p
    assert "ReadSchema: struct<id:string,userId:string,status:string>" in p
    p = plan(fleet.devices_by_location(spark, small_dir))
    assert "ReadSchema: struct<id:string,location:string,status:string,connectivity:string>" in p
    assert "unitModel" not in p and "rand(" not in p


def test_reports_aggregate_before_the_shuffle(spark, small_dir):
    p = plan(fleet.battery_stats(spark, small_dir))
    # partial aggregate, hash exchange, final aggregate, then the sort's range exchange
    assert p.count("HashAggregate") >= 2
    below_shuffle = p[p.index("hashpartitioning(userId"):]
    assert "sha2" not in below_shuffle
    assert "ReadSchema: struct<userId:string,batteryLevel:double>" in below_shuffle
