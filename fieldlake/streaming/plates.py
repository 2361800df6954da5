"""Streaming conversion of incoming instrument reports."""

from pyspark.sql import DataFrame

from fieldlake.jobs.genetics.plates import parse_plate_calls, rejected_reports
from fieldlake.sources.folders import filter_files_by_glob
from fieldlake.streaming.running import StreamJob


def convert_landing_reports(files: DataFrame, job: StreamJob) -> DataFrame:
    """Append each new report's calls exactly once, record rejected files, and return the calls."""
    reports = filter_files_by_glob(files, "plates/*.csv")
    read_calls = job.append("calls", parse_plate_calls(reports))
    job.append("rejected_reports", rejected_reports(reports))
    job.wait()
    return read_calls()
