"""End-to-end checks of a short serial capture against hand-computed results."""

from __future__ import annotations

from itertools import cycle

import pytest

from gaugeline import schemas
from gaugeline.plans import reports
from tests.support import time_at, values, write_dataset

# States the device cycles through, as (pH, humidity, derived temperature).
STATES = [
    (7.2, 45, 23.3),
    (7.0, 25, 18.0),
    (6.8, 75, 36.7),
    (5.5, 40, 18.0),
    (8.5, 50, 31.0),
    (7.0, 55, 27.5),
]
SAMPLES = list(zip(range(15), cycle(STATES)))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = {
        schemas.PLANTS: [(1, "North")],
        schemas.ASSETS: [(1, 1, "Pump", "PUMP")],
        schemas.SENSORS: [(1, 1, "TEMPERATURA", "C"), (2, 1, "UMIDADE", "PCT")],
        schemas.SENSOR_PAIRS: [(1, 1, 2)],
        schemas.SERIAL_LOGS: [(1, "a.log", 1, 2, None, True, time_at(0))],
        schemas.SERIAL_LINES: [
            (1, n, f"{n + 1},1,1,{ph},{humidity},0\r".encode())
            for n, (ph, humidity, _) in SAMPLES
        ],
        schemas.READINGS: [
            (2 * n + sensor_id, sensor_id, time_at(2 * n), float(value))
            for n, (_, humidity, temperature) in SAMPLES
            for sensor_id, value in ((1, temperature), (2, humidity))
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("capture"), tables)


def test_reports(spark, data_dir):
    [(mean,)] = values(reports.asset_hourly_means(spark, data_dir), "mean_value")
    assert mean == pytest.approx((387 + 725) / 30)
    assert reports.asset_summary_view(spark, data_dir).count() == 15
    assert values(reports.sensor_catalog(spark, data_dir)) == [
        (1, "Pump", "TEMPERATURA, UMIDADE")
    ]
    moving_means = [
        row.moving_mean for row in reports.moving_average(spark, data_dir).collect()
    ]
    assert moving_means[:6] == pytest.approx([23.3, 20.65, 26, 24, 25.4, 26.24])
    assert reports.top_vibration_assets(spark, data_dir).isEmpty()
    assert reports.latest_anomalies(spark, data_dir).isEmpty()
    latest_ids = values(reports.latest_readings(spark, data_dir), "reading_id")
    assert latest_ids == [(reading_id,) for reading_id in range(30, 20, -1)]
