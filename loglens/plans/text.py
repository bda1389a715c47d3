"""Batch queries over console text (``typed_lines``) and department documents (``company_docs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.text import split_on_spaces
from loglens.sources.files import DEPARTMENT_FIELDS, json_documents
from loglens.sources.tables import read_table


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One ``word`` row per token of Java-style single-space splitting."""
    return lines.select(F.explode(split_on_spaces(line_col)).alias("word"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all typed lines, the empty word included."""
    return words(read_table(spark, data_dir, "typed_lines")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))


# Java split(" ") in SQL: drop trailing spaces; '' gives one empty token, spaces only none.
JAVA_SPLIT_SQL = (
    "CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)

WORD_COUNT_SQL = (
    f"SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({JAVA_SPLIT_SQL}) AS word FROM typed_lines) "
    "GROUP BY word"
)


def company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department documents as a table: Name, No_Of_Emp, Region, Address."""
    return json_documents(read_table(spark, data_dir, "company_docs"), "doc",
                          integer_fields=("No_Of_Emp",),
                          columns=("Name", "No_Of_Emp", "Region", "Address"), declared=DEPARTMENT_FIELDS)


# No_Of_Emp read leniently: a JSON integer, or a string of ASCII digits.
STAFF_COUNT_SQL = (
    "CASE WHEN json_type(doc, '$.No_Of_Emp') IN ('UBIGINT', 'BIGINT') "
    "THEN try_cast(json_extract_string(doc, '$.No_Of_Emp') AS BIGINT) "
    "WHEN json_type(doc, '$.No_Of_Emp') = 'VARCHAR' AND "
    "regexp_full_match(json_extract_string(doc, '$.No_Of_Emp'), '[0-9]+') "
    "THEN try_cast(json_extract_string(doc, '$.No_Of_Emp') AS BIGINT) END"
)


def column_sum(spark: SparkSession, data_dir: str,
               aggregates: dict[str, str] | None = None) -> DataFrame:
    """Aggregate the whole department table from a column-to-function map.

    The default sums the staff counts; the one result column is ``total``
    when a single aggregate is given.
    """
    aggregates = aggregates or {"No_Of_Emp": "sum"}
    out = company_records(spark, data_dir).agg(aggregates)
    if len(aggregates) == 1:
        out = out.toDF("total")
        if dict(out.dtypes)["total"] in ("bigint", "int"):
            out = out.select(F.col("total").cast("bigint"))
    return out


COLUMN_SUM_SQL = f"SELECT sum({STAFF_COUNT_SQL})::BIGINT AS total FROM company_docs"


def project_columns(spark: SparkSession, data_dir: str,
                    columns: tuple[str, ...] | None = ("Name", "No_Of_Emp"),
                    view: str = "departments") -> DataFrame:
    """Select named columns (or every column with ``columns=None``) of the department table in SQL."""
    company_records(spark, data_dir).createOrReplaceTempView(view)
    selected = "*" if columns is None else ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {selected} FROM {view}")


PROJECT_COLUMNS_SQL = (
    "SELECT CASE WHEN json_type(doc, '$.Name') = 'VARCHAR' THEN json_extract_string(doc, '$.Name') END AS \"Name\", "
    f"{STAFF_COUNT_SQL} AS \"No_Of_Emp\" FROM company_docs"
)
