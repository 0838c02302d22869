"""Repair raw tracking exports into the pipe-delimited files that the loader reads."""

from __future__ import annotations

from pyspark.sql import SparkSession

from boardflow.functions.text import repaired_line
from boardflow.sources.exports import Exports


def repair_files(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Write a repaired copy of each export and return the output directory. A rerun overwrites previous output.

    All lines are kept, including headers and blank lines, to preserve line numbers.
    """
    return repair_exports(Exports.at(spark, input_path), output_path)


def repair_exports(exports: Exports, output_path: str) -> str:
    return exports.write_edited(output_path, repaired_line)
