"""Event and detection pairs against all pairs compared with unit vectors."""

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tremora.plans import catalog


def test_pairs_equal_a_search_of_all_pairs(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    origins = duckdb.sql(f"select *, epoch_us(origin_ts) t from '{root}/bulletin_origins.parquet'").df()
    heard = duckdb.sql(f"""
        with site as (select distinct on (station[:3]) station[:3] a, latitude lat, longitude lon
                      from '{root}/channel_epochs.parquet'
                      order by station[:3], station, channel, on_date, latitude, longitude)
        select distinct detection_id, kind, azimuth, epoch_us(date_time) t, lat, lon
        from '{root}/arrival_detections.parquet' join site on a = station[:3] where phase = 'I'""").df()

    def vectors(lat, lon):
        lat, lon = np.radians(lat.to_numpy()), np.radians(lon.to_numpy())
        up = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
        east = np.stack([-np.sin(lon), np.cos(lon), 0 * lon], 1)
        return up, east, np.cross(up, east)

    up, east, north = vectors(heard.lat, heard.lon)
    want = set()
    for o, place in zip(origins.itertuples(), vectors(origins.latitude, origins.longitude)[0]):
        km = 6367.47 * np.arctan2(np.linalg.norm(np.cross(up, place), axis=1), up @ place)
        seconds = (heard.t.to_numpy() - o.t) / 1e6
        error = (heard.azimuth - np.degrees(np.arctan2(east @ place, north @ place)) + 180) % 360 - 180
        fits = (seconds > 0) & (km >= 0.22 * seconds) & (km <= 0.34 * seconds) & (abs(error) <= 10)
        want |= {(o.event_id, o.bulletin, d.detection_id, d.kind) for d in heard[fits].itertuples()}
    got = [tuple(row)[:4] for row in catalog.match_event_detections(spark, root).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_pairs_are_found_by_several_tasks(spark, data_dir):
    pairs = catalog.match_event_detections(spark, f"{data_dir}/sf0.1").select(F.spark_partition_id().alias("task"))
    assert pairs.distinct().count() > 3
