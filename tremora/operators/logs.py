"""Request transcripts: line search and outcome classification.

A transcript is the console log of one data-service request, one row per
line (``log_id``, ``line_no``, ``line``).  Classification is done with
aggregates that combine map-side (``max_by``, ``min_by``, ``bool_or``,
``sum``), so even one very long transcript is reduced in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# markers in the service client's console output
ERROR_MARK = " - ERROR - "
STATUS_MARK = "job status has changed to:"
ERROR_LOG_MARK = "ERROR_LOG"
EMPTY_MARK = "Your request did not return any results."
SAVE_MARK = "Save retrieved data"
RETRIEVED_MARK = "Retrieved"
QUOTA_MARK = "daily quota"


def _after(line, marker: str, last: bool = False):
    """Text after the first (or last) occurrence of ``marker``, null when absent."""
    if last:
        parts = F.split(line, F.lit(_regex_literal(marker)))
        return F.when(line.contains(marker), F.element_at(parts, -1))
    pos = F.instr(line, marker)
    return F.when(pos > 0, F.substring(line, pos + len(marker), 1 << 30))


def _regex_literal(text: str) -> str:
    import re
    return re.escape(text)


def search_lines(lines: DataFrame, needle: str | None, split: bool = True, offset: int = 0,
                 case_sensitive: bool = True, key: str = "log_id") -> DataFrame:
    """Lines of each log containing ``needle``: the line, the text after it, or a neighbour.

    With ``offset`` 0 the result is the matching line (``split`` false) or
    the trimmed text after the first match (``split`` true).  With a
    non-zero offset the result is the whole line that many positions after
    (before, if negative) the match, and no row when that is out of range.
    """
    if needle is None:
        return lines.sparkSession.createDataFrame([], f"{key} bigint, line_no int, result string")
    base = lines.dropDuplicates([key, "line_no"])
    hay = F.col("line") if case_sensitive else F.lower("line")
    pin = needle if case_sensitive else needle.lower()
    pos = F.instr(hay, pin)
    if offset == 0:
        result = (F.trim(F.substring("line", pos + len(pin), 1 << 30)) if split
                  else F.col("line"))
        return base.where(pos > 0).select(key, "line_no", result.alias("result"))
    w = Window.partitionBy(key).orderBy("line_no")
    neighbour = F.lead("line", offset).over(w) if offset > 0 else F.lag("line", -offset).over(w)
    return (base.select(key, "line_no", "line", (pos > 0).alias("_hit"),
                        neighbour.alias("result"))
            .where(F.col("_hit") & F.col("result").isNotNull())
            .select(key, "line_no", "result"))


def lines_contain(lines: DataFrame, needle: str, case_sensitive: bool = True,
                  key: str = "log_id") -> DataFrame:
    """Per log: whether any line contains ``needle``."""
    hay = F.col("line") if case_sensitive else F.lower("line")
    pin = needle if case_sensitive else needle.lower()
    return lines.groupBy(key).agg(F.bool_or(hay.contains(pin)).alias("contains"))


def request_outcomes(transcripts: DataFrame) -> DataFrame:
    """Per transcript: final status, outcome, error, saved files and bytes retrieved.

    Outcome, first match: no status line is ``rejected`` (error from the
    line after ``ERROR_LOG``, else the second-to-last error); ``completed``
    without the empty-result line is ``ok``; a first error mentioning the
    daily quota is ``quota``; any other error is ``failed``; else ``empty``.
    Bytes are the sum of the counts on ``Retrieved`` lines, 0 for rejected,
    quota and failed transcripts.
    """
    lines = transcripts.dropDuplicates(["log_id", "line_no"])
    line = F.col("line")
    err = _after(line, ERROR_MARK)
    status = F.lower(F.trim(_after(line, STATUS_MARK, last=True)))
    saved = F.expr("substring(trim(_saved), 1, length(trim(_saved)) - 2)")
    retrieved = F.split(F.trim(_after(line, RETRIEVED_MARK)), " ")
    feats = (lines.select("log_id", "job_id", "day", "line_no",
                          err.alias("_err"), status.alias("_status"),
                          (F.trim(line) == ERROR_LOG_MARK).alias("_mark"),
                          line.contains(EMPTY_MARK).alias("_empty"),
                          F.when(line.contains(SAVE_MARK), _after(line, " in ")).alias("_saved"),
                          F.when(line.contains(RETRIEVED_MARK),
                                 F.element_at(retrieved, 1).try_cast("long")).alias("_bytes"))
             .withColumn("_file", F.when(F.col("_saved").isNotNull(), saved)))
    first = (feats.groupBy("log_id")
             .agg(F.max("job_id").alias("job_id"), F.max("day").alias("day"),
                  F.max_by("_status", F.when(F.col("_status").isNotNull(), F.col("line_no")))
                  .alias("status"),
                  F.bool_or(F.col("_status").isNotNull()).alias("_has_status"),
                  F.bool_or("_empty").alias("_has_empty"),
                  F.min_by("_err", F.when(F.col("_err").isNotNull(), F.col("line_no")))
                  .alias("first_error"),
                  F.max(F.when(F.col("_err").isNotNull(), F.col("line_no"))).alias("_last_err"),
                  F.min(F.when(F.col("_mark"), F.col("line_no"))).alias("_mark_line"),
                  F.sum("_bytes").alias("_bytes"),
                  F.array_sort(F.collect_list(F.when(F.col("_file").isNotNull(),
                                                     F.struct("line_no", "_file"))))
                  .alias("_files")))
    marks = first.select("log_id", "_last_err", "_mark_line")
    second = (feats.join(marks, "log_id")
              .groupBy("log_id")
              .agg(F.max_by("_err", F.when(F.col("_err").isNotNull()
                                           & (F.col("line_no") < F.col("_last_err")),
                                           F.col("line_no"))).alias("_second_last"),
                   F.max(F.when(F.col("line_no") == F.col("_mark_line") + 1, F.col("_err")))
                   .alias("_after_mark")))
    j = first.join(second, "log_id", "left")
    outcome = (F.when(~F.col("_has_status"), "rejected")
               .when((F.col("status") == "completed") & ~F.col("_has_empty"), "ok")
               .when(F.col("first_error").contains(QUOTA_MARK), "quota")
               .when(F.col("first_error").isNotNull(), "failed")
               .otherwise("empty"))
    rejected_error = F.when(F.col("_mark_line").isNotNull(), F.col("_after_mark")).otherwise(
        F.col("_second_last"))
    error = (F.when(F.col("outcome") == "rejected", rejected_error)
             .when(F.col("outcome").isin("quota", "failed"), F.col("first_error")))
    bytes_ = F.when(F.col("outcome").isin("rejected", "quota", "failed"), F.lit(0)).otherwise(
        F.coalesce("_bytes", F.lit(0)))
    return (j.withColumn("outcome", outcome)
            .select("log_id", "job_id", "day", "status", "outcome", error.alias("error"),
                    F.transform("_files", lambda x: x["_file"]).alias("files"),
                    bytes_.cast("long").alias("bytes")))


def request_error_counts(outcomes: DataFrame) -> DataFrame:
    """How often each error text occurs, by outcome, with the days it was seen."""
    return (outcomes.where(F.col("error").isNotNull())
            .groupBy("outcome", "error")
            .agg(F.count(F.lit(1)).alias("n_logs"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day")))


# DuckDB statement of request_outcomes, used as a test oracle.
REQUEST_OUTCOMES_SQL = """
WITH l AS (SELECT DISTINCT ON (log_id, line_no) * FROM transcript_lines),
f AS (
  SELECT log_id, job_id, day, line_no,
         CASE WHEN strpos(line, ' - ERROR - ') > 0
              THEN substr(line, strpos(line, ' - ERROR - ') + 11) END AS err,
         CASE WHEN strpos(line, 'job status has changed to:') > 0
              THEN lower(trim(string_split(line, 'job status has changed to:')[-1])) END AS st,
         trim(line) = 'ERROR_LOG' AS mark,
         strpos(line, 'Your request did not return any results.') > 0 AS empty,
         CASE WHEN strpos(line, 'Save retrieved data') > 0 AND strpos(line, ' in ') > 0
              THEN trim(substr(line, strpos(line, ' in ') + 4)) END AS saved,
         CASE WHEN strpos(line, 'Retrieved') > 0
              THEN TRY_CAST(string_split(trim(substr(line, strpos(line, 'Retrieved') + 9)),
                                         ' ')[1] AS BIGINT) END AS b
  FROM l),
g AS (
  SELECT log_id, max(job_id) AS job_id, max(day) AS day,
         arg_max(st, line_no) FILTER (WHERE st IS NOT NULL) AS status,
         count(st) > 0 AS has_status, bool_or(empty) AS has_empty,
         arg_min(err, line_no) FILTER (WHERE err IS NOT NULL) AS first_error,
         min(line_no) FILTER (WHERE mark) AS mark_line, sum(b) AS bytes,
         list(left(saved, length(saved) - 2) ORDER BY line_no)
           FILTER (WHERE saved IS NOT NULL) AS files
  FROM f GROUP BY log_id),
e AS (
  SELECT log_id, err, row_number() OVER (PARTITION BY log_id ORDER BY line_no DESC) AS k
  FROM f WHERE err IS NOT NULL),
o AS (
  SELECT g.*,
         CASE WHEN NOT has_status THEN 'rejected'
              WHEN status = 'completed' AND NOT has_empty THEN 'ok'
              WHEN contains(first_error, 'daily quota') THEN 'quota'
              WHEN first_error IS NOT NULL THEN 'failed' ELSE 'empty' END AS outcome,
         am.err AS after_mark, sl.err AS second_last
  FROM g
  LEFT JOIN f am ON am.log_id = g.log_id AND am.line_no = g.mark_line + 1
  LEFT JOIN e sl ON sl.log_id = g.log_id AND sl.k = 2)
SELECT log_id, job_id, day, status, outcome,
       CASE WHEN outcome = 'rejected'
            THEN CASE WHEN mark_line IS NOT NULL THEN after_mark ELSE second_last END
            WHEN outcome IN ('quota', 'failed') THEN first_error END AS error,
       coalesce(files, []) AS files,
       CASE WHEN outcome IN ('rejected', 'quota', 'failed') THEN 0
            ELSE coalesce(bytes, 0) END AS bytes
FROM o
"""

SEARCH_LINES_SQL = """
SELECT DISTINCT ON (log_id, line_no) log_id, line_no,
       trim(substr(line, strpos(line, 'Retrieved') + 9)) AS result
FROM transcript_lines WHERE strpos(line, 'Retrieved') > 0
"""

REQUEST_ERROR_COUNTS_SQL = """
WITH o AS (""" + REQUEST_OUTCOMES_SQL + """)
SELECT outcome, error, count(*) AS n_logs, min(day) AS first_day, max(day) AS last_day
FROM o WHERE error IS NOT NULL GROUP BY outcome, error
"""
