"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect,
over views named after the tables). They state what a query returns, as an
independent check of the DataFrame code."""

# The flat projection of the measurement union of a relation aliased ``r``.
FLAT_UNIT_MODEL_SQL = """
  CASE WHEN r.unitModel IS NULL THEN NULL ELSE concat_ws(',',
    CASE WHEN r.unitModel.AirQuality IS NOT NULL THEN 'AirQuality' END,
    CASE WHEN r.unitModel.Humidity IS NOT NULL THEN 'Humidity' END,
    CASE WHEN r.unitModel.LightIntensity IS NOT NULL THEN 'LightIntensity' END,
    CASE WHEN r.unitModel.Motion IS NOT NULL THEN 'Motion' END,
    CASE WHEN r.unitModel.Temperature IS NOT NULL THEN 'Temperature' END) END AS unitModel_branches,
  r.unitModel.AirQuality.co2Level AS unitModel_AirQuality_co2Level,
  r.unitModel.AirQuality.vocLevel AS unitModel_AirQuality_vocLevel,
  r.unitModel.AirQuality.unit AS unitModel_AirQuality_unit,
  r.unitModel.Humidity.value AS unitModel_Humidity_value,
  r.unitModel.Humidity.unit AS unitModel_Humidity_unit,
  r.unitModel.LightIntensity.value AS unitModel_LightIntensity_value,
  r.unitModel.LightIntensity.unit AS unitModel_LightIntensity_unit,
  r.unitModel.Motion.detected AS unitModel_Motion_detected,
  r.unitModel.Motion.timestamp AS unitModel_Motion_timestamp,
  r.unitModel.Temperature.value AS unitModel_Temperature_value,
  r.unitModel.Temperature.unit AS unitModel_Temperature_unit"""

# A location with the characters before its first ASCII space replaced by xxxx.
MASKED_LOCATION_SQL = """CASE WHEN strpos(r.location, ' ') = 0 THEN 'xxxx'
  ELSE 'xxxx' || substr(r.location, strpos(r.location, ' ')) END"""

# All 15 reading columns of ``r``, flat.
FLAT_READING_SQL = f"""r.id, r.serialNumber, r.sensorType, r.model, r.userId, r.location,{FLAT_UNIT_MODEL_SQL},
  r.status, r.lastUpdated, r.batteryLevel, r.connectivity, r.manufacturer, r.firmwareVersion,
  r.createdAt, r.updatedAt"""
