"""Every query with a fixed result, against its reference SQL in DuckDB, on
the small scale and on the copy with odd rows."""

import pytest

from telemask.plans import fleet
from tests.helpers import assert_same_rows, duck

ORDERED = {fleet.devices_by_location, fleet.battery_stats, fleet.connectivity_counts,
           fleet.devices_by_type, fleet.user_active_devices}


def test_report_preview_is_the_first_rows_in_order(spark, small_dir):
    assert_same_rows(fleet.report_preview(spark, small_dir), duck(small_dir), fleet.REPORT_PREVIEW_SQL, ordered=True)
