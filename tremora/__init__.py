"""tremora: Spark jobs for seismic and infrasound sensor-network archives.

The package keeps a day-partitioned waveform archive complete and measured:
it parses delivered reports and station XML, selects data by station,
channel, time and region, merges overlapping deliveries into an archive,
measures availability and quality, and plans which channel-days to fetch
again within a byte budget, in batch or incrementally.

Every public operator is a plain ``DataFrame -> DataFrame`` function, so
Catalyst sees one lazy plan from the Parquet scan to the result.
"""

__version__ = "0.1.0"
