import datetime as dt

import pytest

from tests.oracle import assert_same
from tremora.operators import coverage, epochs, rates
from tremora.plans import backfill, catalog

D = dt.date


@pytest.mark.parametrize("name,sql", [
    ("expected_days", epochs.EXPECTED_CHANNEL_DAYS_SQL),
    ("daily_availability", coverage.DAILY_AVAILABILITY_SQL),
    ("provider_availability", coverage.PROVIDER_AVAILABILITY_SQL),
    ("check_sampling_rates", rates.CHECK_SAMPLING_RATES_SQL),
    ("plan_backfill", backfill.PLAN_BACKFILL_SQL),
    ("backfill_by_reason", backfill.BACKFILL_BY_REASON_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, name, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same(getattr(catalog, name)(spark, root), sql, root)


def _epochs(spark, rows):
    cols = ("network station channel auxiliary latitude longitude coordinate_system elevation "
            "depth hang vang sampling_rate instrument on_date off_date").split()
    full = [("IM", s, c, "", 0.0, 0.0, None, 0.0, None, 0.0, 0.0, r, "X", on, off)
            for s, c, r, on, off in rows]
    from tremora.tables import SCHEMAS
    return spark.createDataFrame(full, SCHEMAS["channel_epochs"]).select(*cols)


def test_epoch_boundaries(spark):
    ch = _epochs(spark, [
        ("I18H1", "BDF", 20.0, D(2024, 1, 1), D(2024, 1, 3)),   # off_date excluded
        ("I18H1", "BDF", 20.0, D(2024, 1, 1), D(2024, 1, 3)),   # duplicate epoch
        ("I18H2", "LDA", 1.0, D(2023, 12, 1), None),            # open epoch
        ("I18H3", "BDF", 20.0, D(2024, 1, 2), D(2024, 1, 2)),   # empty epoch
    ])
    got = epochs.expected_channel_days(ch, D(2024, 1, 1), D(2024, 1, 4))
    days = sorted((r.station, r.day) for r in got.collect())
    assert days == [("I18H1", D(2024, 1, 1)), ("I18H1", D(2024, 1, 2)),
                    ("I18H2", D(2024, 1, 1)), ("I18H2", D(2024, 1, 2)),
                    ("I18H2", D(2024, 1, 3)), ("I18H2", D(2024, 1, 4))]
    # covering selection keeps an epoch whose off_date equals the end day
    kept = epochs.select_channels(ch, "I18*", "BDF", D(2024, 1, 1), D(2024, 1, 3))
    assert kept.count() == 2
    assert epochs.select_channels(ch, "i18h2", None, D(2024, 1, 5)).count() == 1
