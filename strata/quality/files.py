"""CSV file checks for problems that a permissive read would not report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.columns import quote_identifier
from strata.functions.parsing import QUOTED_TEXT_PATTERN, parse_first_csv_record
from strata.operators.skew import measure_skew
from strata.session import materialize

_PREAMBLE_PATTERN = "^\N{BYTE ORDER MARK}?[\r\n]*+"


def audit_files(files_df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Report each CSV file's ``header``, total, short and long record counts, and the file it duplicates, if any.

    Each file is read once; only its metrics and content hash are passed downstream.
    """
    file_id = quote_identifier(id_column)
    content = quote_identifier(content_column)
    files_df = files_df.select(
        file_id,
        F.sha2(content, 256).alias("_digest"),
        F.regexp_replace(content, _PREAMBLE_PATTERN, "").alias("_text"),
    )
    text = F.col("_text")
    header = F.when(text != "", F.array_join(parse_first_csv_record(text), "|"))
    metrics_df = files_df.withColumns(
        {"header": header, "_commas": _count_commas_per_record(text)}
    ).selectExpr(
        file_id,
        "_digest",
        "header",
        "greatest(size(_commas) - 1L, 0) AS records",
        "bigint(size(filter(_commas, commas -> commas < _commas[0]))) AS short_records",
        "bigint(size(filter(_commas, commas -> commas > _commas[0]))) AS long_records",
    )
    metrics_df = materialize(metrics_df, "file-measures")
    originals_df = metrics_df.groupBy("_digest").agg(F.min(file_id).alias("_original"))
    audit_df = measure_skew(metrics_df, ["_digest"]).lookup(
        metrics_df, originals_df, "inner"
    )
    return audit_df.selectExpr("*", f"nullif(_original, {file_id}) AS repeat_of").drop(
        "_digest", "_original"
    )


def _count_commas_per_record(text: Column) -> Column:
    """Count the delimiters in each non-empty record, masking quoted text to ignore embedded commas and line breaks."""
    records = F.filter(
        F.split(F.regexp_replace(text, QUOTED_TEXT_PATTERN, "x"), "\r?\n"),
        lambda line: line != "",
    )
    return F.transform(records, lambda line: F.regexp_count(line, F.lit(",")))
