"""Fixed-width reports delivered by the data service: channels, daily status, arrivals.

Reports arrive as text files; ``read_report_lines`` turns a folder of them
into ``(file, line_no, line)`` rows, the shape every loader takes.  A file
is accepted only if it names the request it answers and its data type; then
its header block, column header, footer and blank lines are dropped and the
remaining lines are cut at fixed, 0-based half-open positions.  Every field
is trimmed; empty, missing (short line) or unparsable values become null.
All work is per line or per file aggregate, so files are parsed in parallel.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions.velocity import velocity_columns

# (name, first, end, type) of each field, 0-based half-open, as laid out by the service
CHANNEL_FIELDS = [
    ("network", 0, 10, "string"), ("station", 10, 16, "string"), ("channel", 16, 20, "string"),
    ("auxiliary", 20, 26, "string"), ("latitude", 26, 35, "double"),
    ("longitude", 35, 46, "double"), ("coordinate_system", 46, 59, "string"),
    ("elevation", 59, 65, "double"), ("depth", 65, 71, "double"), ("hang", 71, 79, "double"),
    ("vang", 79, 84, "double"), ("sampling_rate", 84, 96, "double"),
    ("instrument", 96, 103, "string"), ("on_date", 103, 114, "date"),
    ("off_date", 114, 126, "date"),
]
STATUS_FIELDS = [
    ("network", 0, 10, "string"), ("station", 10, 16, "string"), ("channel", 16, 20, "string"),
    ("pct_received", 20, 29, "double"), ("pct_avail_ua", 29, 37, "double"),
    ("pct_available", 37, 45, "double"), ("gaps", 45, 51, "long"),
    ("samples", 51, 61, "long"), ("constant", 61, 71, "long"), ("mean", 71, 83, "double"),
    ("rms", 83, 96, "double"),
]
ARRIVAL_FIELDS = [
    ("network", 0, 10, "string"), ("station", 10, 16, "string"), ("beam_id", 16, 29, "string"),
    ("date_time", 29, 53, "timestamp"), ("phase", 53, 54, "string"),
    ("azimuth", 59, 68, "double"), ("slowness", 68, 74, "double"), ("snr", 74, 80, "double"),
    ("amplitude", 80, 90, "double"), ("period", 90, 96, "double"), ("sta", 96, 102, "double"),
    ("duration", 102, 108, "double"), ("author", 108, 115, "string"),
    ("detection_id", 115, 128, "string"),
]

# lines before the column header in each product
CHANNEL_SKIP, STATUS_SKIP, ARRIVAL_SKIP = 6, 8, 12
DATE_FORMAT = "yyyy-MM-dd"
STATUS_DATE_FORMAT = "yyyy/MM/dd"
ARRIVAL_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss.SSS"
REPORT_PERIOD_MARK = "Report period from"
DEFAULT_NETWORK = "IM"


def split_files(files: DataFrame) -> DataFrame:
    """``(file, value)`` rows of whole file texts as ``(file, line_no, line)`` lines.

    Each text is split on newlines and exploded with its position; the empty
    element after a final newline is removed.  Carriage returns are kept, as
    delivered.  Works on batch and streaming frames alike.
    """
    parts = files.select("file", F.posexplode(F.split("value", "\n")).alias("line_no", "line"),
                         F.size(F.split("value", "\n")).alias("_n"))
    last_empty = (F.col("line_no") == F.col("_n") - 1) & (F.col("line") == "")
    return parts.where(~last_empty).select("file", F.col("line_no").cast("int"), "line")


def relative_name(path: Column, root: str) -> Column:
    """The part of a file URI after ``root``, so names match what the manifest lists."""
    tail = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", root.rstrip("/")).lstrip("/")
    return F.regexp_extract(path, re.escape(tail) + "/(.*)$", 1)


def read_report_lines(spark: SparkSession, path: str, relative: bool = False) -> DataFrame:
    """Every line of every report file under ``path`` as ``(file, line_no, line)``.

    Each file is read whole (one task per file).  ``file`` is the file's full
    path, or its path below ``path`` when ``relative`` is true.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    name = F.col("_metadata.file_path")
    return split_files(raw.select((relative_name(name, path) if relative else name)
                                  .alias("file"), "value"))


def request_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every delivered line as it is, with its request and its ``position`` among the request's lines.

    A request's files follow each other by name.  Lines are numbered within their
    file, and the files' sizes give each file's offset, so no request is gathered
    in one task.  A file that ``manifest`` lacks counts on its own.
    """
    files = lines.groupBy("file").agg(F.count("*").alias("_n")).join(manifest.select("file", "request_id", "product"), "file", "left")
    own = F.when(F.col("request_id").isNull(), F.col("file"))
    earlier = Window.partitionBy("request_id", own).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", "request_id", "product", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.withColumn("_i", F.row_number().over(Window.partitionBy("file").orderBy("line_no")) - 1)
    return numbered.join(offsets, "file").select("request_id", "product", (F.col("_before") + F.col("_i")).alias("position"),
                                                 "file", "line_no", "line")


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def report_type(product: Column) -> Column:
    """Product name up to the first ``:`` (``ARRIVAL:AUTOMATIC`` is ``ARRIVAL``)."""
    return F.split(product, ":").getItem(0)


def validate_reports(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest file: whether it names its request id and ``DATA_TYPE <type>``.

    A manifest file with no lines fails both checks.
    """
    m = manifest.select("file", "request_id", report_type(F.col("product")).alias("_type"))
    text = lines.select("file", strip_cr(F.col("line"))
                                                            .alias("_line"))
    checks = (text.join(m, "file")
              .groupBy("file")
              .agg(F.bool_or(F.col("_line").contains(F.col("request_id"))).alias("has_id"),
                   F.bool_or(F.col("_line").contains(F.concat(F.lit("DATA_TYPE "), F.col("_type"))))
                   .alias("has_type")))
    return (m.join(checks, "file", "left")
            .select("file", "request_id", F.coalesce("has_id", F.lit(False)).alias("has_id"),
                    F.coalesce("has_type", F.lit(False)).alias("has_type"))
            .withColumn("valid", F.col("has_id") & F.col("has_type")))


def rejected_reports(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files that fail validation, with the reason."""
    reason = F.concat_ws("; ", F.when(~F.col("has_id"), F.lit("request id missing")),
                         F.when(~F.col("has_type"), F.lit("data type missing")))
    return (validate_reports(lines, manifest).where(~F.col("valid"))
            .select("file", "request_id", reason.alias("reason")))


def body_lines(lines: DataFrame, manifest: DataFrame, product_type: str,
               skip: int) -> DataFrame:
    """Data lines of valid files of one product type, with the file's product.

    Lines ``0 .. skip-1`` and the column header at ``skip`` are dropped, as
    are blank lines and the last non-blank line (the footer).
    """
    m = manifest.where(report_type(F.col("product")) == product_type)
    valid = validate_reports(lines, m).where("valid").select("file")
    files = m.join(valid, "file", "left_semi").select("file", "product")
    text = (lines.join(files, "file")
            .withColumn("line", strip_cr(F.col("line"))))
    footer = (text.where(F.trim("line") != "").groupBy("file")
              .agg(F.max("line_no").alias("_footer")))
    return (text.join(footer, "file")
            .where((F.col("line_no") > skip) & (F.col("line_no") != F.col("_footer"))
                   & (F.trim("line") != ""))
            .drop("_footer"))


def _field(line: Column, first: int, end: int, kind: str, fmt: str | None = None) -> Column:
    raw = F.trim(F.substring(line, first + 1, end - first))
    value = F.when(raw != "", raw)
    if kind == "string":
        return value
    if kind == "date":
        return F.to_date(F.try_to_timestamp(value, F.lit(fmt or DATE_FORMAT)))
    if kind == "timestamp":
        return F.try_to_timestamp(value, F.lit(fmt or ARRIVAL_TIME_FORMAT))
    return value.try_cast(kind)


def _fields(spec, fmt: str | None = None) -> list[Column]:
    return [_field(F.col("line"), a, b, kind, fmt).alias(name) for name, a, b, kind in spec]


def load_channel_reports(lines: DataFrame, manifest: DataFrame,
                         skip: int = CHANNEL_SKIP) -> DataFrame:
    """Channel epochs from valid CHANNEL reports; a blank network becomes ``IM``."""
    body = body_lines(lines, manifest, "CHANNEL", skip)
    return (body.select("file", "line_no", *_fields(CHANNEL_FIELDS))
            .withColumn("network", F.coalesce("network", F.lit(DEFAULT_NETWORK))))


def load_status_reports(lines: DataFrame, manifest: DataFrame,
                        skip: int = STATUS_SKIP) -> DataFrame:
    """Daily status rows from valid CHAN_STATUS reports, stamped with each file's report day.

    The day is the first token after the file's first ``Report period from``;
    rows whose fields are all null are dropped.
    """
    body = body_lines(lines, manifest, "CHAN_STATUS", skip)
    text = lines.withColumn("line", strip_cr(F.col("line")))
    pos = F.instr("line", REPORT_PERIOD_MARK)
    token = F.split(F.trim(F.substring("line", pos + len(REPORT_PERIOD_MARK), 1 << 30)),
                    " ").getItem(0)
    days = (text.where(pos > 0).groupBy("file")
            .agg(F.min_by(token, "line_no").alias("_token"))
            .select("file", F.to_date(F.try_to_timestamp("_token", F.lit(STATUS_DATE_FORMAT)))
                    .alias("day")))
    names = [f[0] for f in STATUS_FIELDS]
    rows = body.select("file", "line_no", *_fields(STATUS_FIELDS))
    any_value = F.lit(False)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
    return rows.where(any_value).join(days, "file", "left").select("file", "line_no", *names,
                                                                      "day")


def load_arrival_reports(lines: DataFrame, manifest: DataFrame,
                         skip: int = ARRIVAL_SKIP) -> DataFrame:
    """Detections from valid ARRIVAL:<KIND> reports with apparent velocities."""
    body = body_lines(lines, manifest, "ARRIVAL", skip)
    kind = F.lower(F.split("product", ":").getItem(1))
    rows = body.select("file", "line_no", kind.alias("kind"), *_fields(ARRIVAL_FIELDS))
    velocity, velocity_m_s = velocity_columns(F.col("slowness"))
    return rows.select("*", velocity.alias("velocity"), velocity_m_s.alias("velocity_m_s"))


# DuckDB statement of validate_reports, used as a test oracle.
VALIDATE_REPORTS_SQL = """
WITH m AS (SELECT file, request_id, split_part(product, ':', 1) AS t FROM report_manifest),
l AS (SELECT DISTINCT file, line_no, regexp_replace(line, chr(13) || '$', '') AS line
      FROM report_files),
c AS (SELECT m.file, bool_or(contains(l.line, m.request_id)) AS has_id,
             bool_or(contains(l.line, 'DATA_TYPE ' || m.t)) AS has_type
      FROM m JOIN l USING (file) GROUP BY m.file)
SELECT m.file, m.request_id, coalesce(c.has_id, false) AS has_id,
       coalesce(c.has_type, false) AS has_type,
       coalesce(c.has_id, false) AND coalesce(c.has_type, false) AS valid
FROM m LEFT JOIN c USING (file)
"""


def _duck_field(name: str, first: int, end: int, kind: str, fmt: str) -> str:
    raw = f"nullif(trim(substr(line, {first + 1}, {end - first})), '')"
    if kind == "string":
        return f"{raw} AS {name}"
    if kind == "date":
        return f"CAST(try_strptime({raw}, '{fmt}') AS DATE) AS {name}"
    if kind == "timestamp":
        return f"CAST(try_strptime({raw}, '{fmt}') AS TIMESTAMP) AS {name}"
    return f"TRY_CAST({raw} AS {'DOUBLE' if kind == 'double' else 'BIGINT'}) AS {name}"


def _duck_body(product: str, skip: int) -> str:
    """DuckDB CTEs: lines of valid files of one product, and their data lines ``body``."""
    return f"""
WITH m AS (SELECT file, request_id, product FROM report_manifest
           WHERE split_part(product, ':', 1) = '{product}'),
l AS (SELECT DISTINCT file, line_no, regexp_replace(line, chr(13) || '$', '') AS line
      FROM report_files),
v AS (SELECT m.file FROM m JOIN l USING (file) GROUP BY m.file, m.request_id
      HAVING bool_or(contains(l.line, m.request_id))
         AND bool_or(contains(l.line, 'DATA_TYPE {product}'))),
t AS (SELECT l.* FROM l JOIN v USING (file)),
foot AS (SELECT file, max(line_no) AS f FROM t WHERE trim(line) <> '' GROUP BY file),
body AS (SELECT t.*, m.product FROM t JOIN foot USING (file) JOIN m USING (file)
         WHERE line_no > {skip} AND line_no <> f AND trim(line) <> '')
"""


# DuckDB statements of the three report loaders, used as test oracles.
LOAD_CHANNEL_REPORTS_SQL = _duck_body("CHANNEL", CHANNEL_SKIP) + """
SELECT file, line_no, * EXCLUDE (file, line_no, network), coalesce(network, 'IM') AS network
FROM (SELECT file, line_no, """ + ", ".join(
    _duck_field(n, a, b, k, "%Y-%m-%d") for n, a, b, k in CHANNEL_FIELDS) + """ FROM body)
"""

LOAD_STATUS_REPORTS_SQL = _duck_body("CHAN_STATUS", STATUS_SKIP) + """,
days AS (
  SELECT file, CAST(try_strptime(arg_min(string_split(trim(substr(line,
           strpos(line, 'Report period from') + 18)), ' ')[1], line_no), '%Y/%m/%d') AS DATE)
           AS day
  FROM l WHERE strpos(line, 'Report period from') > 0 GROUP BY file),
rows AS (SELECT file, line_no, """ + ", ".join(
    _duck_field(n, a, b, k, "") for n, a, b, k in STATUS_FIELDS) + """ FROM body)
SELECT rows.*, days.day FROM rows LEFT JOIN days USING (file)
WHERE coalesce(""" + ", ".join(f"CAST({n} AS VARCHAR)" for n, *_ in STATUS_FIELDS) + """)
      IS NOT NULL
"""

LOAD_ARRIVAL_REPORTS_SQL = _duck_body("ARRIVAL", ARRIVAL_SKIP) + """,
rows AS (SELECT file, line_no, lower(split_part(product, ':', 2)) AS kind, """ + ", ".join(
    _duck_field(n, a, b, k, "%Y/%m/%d %H:%M:%S.%g") for n, a, b, k in ARRIVAL_FIELDS) + """
         FROM body)
SELECT *, slowness * 6367470.0 * pi() / 180.0 AS velocity,
       CASE WHEN slowness <> 0 THEN 6367470.0 * pi() / 180.0 / slowness END AS velocity_m_s
FROM rows
"""
