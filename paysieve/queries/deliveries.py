"""Queries for inspecting delivered CSV files, which are archived line by line in the `csv_lines` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.csv_text import BOOLEAN_TOKENS, MISSING_TOKENS
from paysieve.roles import PAYMENT_COLUMNS, PAYMENT_HEADER
from paysieve.sources import payment_csv, untyped_csv
from paysieve.sources.delivery import Delivery
from paysieve.sources.folders import Versions
from paysieve.sources.tables import read_table

IS_INTEGER_SQL = "(regexp_full_match({0}, ' *[+-]?[0-9]+ *') AND try_cast({0} AS BIGINT) IS NOT NULL)"
IS_NUMBER_SQL = (
    "(regexp_full_match({0}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND coalesce(isfinite(try_cast({0} AS DOUBLE)), false))"
)

# Shared CTEs: `headers` has one row per file with a non-blank line, and `checked` has one row per data line.
PARSED_LINES_SQL = rf"""
WITH matched AS (
    SELECT *, regexp_extract_all(',' || line_text, $$,('(?:[^']|'')*'|[^,'][^,]*|)$$, 1) AS pieces,
           if(array_to_string(pieces, ',') = line_text, pieces, NULL) AS fields,
           [if(f LIKE '''%', replace(f[2:-2], '''''', ''''), f) FOR f IN fields] AS texts
    FROM csv_lines WHERE file_path LIKE '%.csv' AND trim(line_text, ' ' || chr(9)) <> ''
), headers AS (
    SELECT file_path, line_no AS header_no, fields AS raw_names,
           [replace(regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '''', '') FOR t IN texts] AS names,
           coalesce(names = {list(PAYMENT_HEADER)}, false) AS is_payment_file
    FROM matched QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1
), checked AS (
    SELECT *, CASE WHEN NOT {IS_INTEGER_SQL.format('v[1]')} AND v[1] IS NOT NULL THEN 'step'
                   WHEN NOT {IS_INTEGER_SQL.format('v[5]')} AND v[5] IS NOT NULL THEN 'zipcodeori'
                   WHEN NOT {IS_INTEGER_SQL.format('v[7]')} AND v[7] IS NOT NULL THEN 'zipmerchant'
                   WHEN NOT {IS_NUMBER_SQL.format('v[9]')} AND v[9] IS NOT NULL THEN 'amount'
                   WHEN NOT {IS_NUMBER_SQL.format('v[10]')} AND v[10] IS NOT NULL THEN 'fraud' END AS first_bad,
           CASE WHEN NOT is_payment_file THEN 'header' WHEN fields IS NULL THEN 'quoting'
                WHEN len(fields) > 10 THEN 'too_many_fields' WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
    FROM (SELECT *, [if(t IN {MISSING_TOKENS}, NULL, t) FOR t IN texts] AS v FROM matched)
    JOIN headers USING (file_path) WHERE line_no > header_no
)
"""


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_lines(read_table(spark, data_dir, "csv_lines"))


def csv_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CSV files recursively, with each file's cleaned header, data line count and payment file flag."""
    return payment_csv.summarize_files(_load_delivery(spark, data_dir).require_files())


CSV_FILES_SQL = PARSED_LINES_SQL + """
SELECT file_path, array_to_string(names, ',') AS header, coalesce(n, 0) AS n_data_lines,
       coalesce(is_payment_file, false) AS is_payment_file
FROM (SELECT DISTINCT file_path FROM csv_lines WHERE file_path LIKE '%.csv')
LEFT JOIN headers USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n FROM checked GROUP BY ALL) USING (file_path)
"""


def clean_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned name of every header field, to help debug schema mismatches."""
    return _load_delivery(spark, data_dir).header_fields().drop("file_id")


HEADER_FIELDS_SQL = PARSED_LINES_SQL + """
SELECT file_path, generate_subscripts(names, 1) AS column_no,
       unnest(raw_names) AS raw_name, unnest(names) AS column_name
FROM headers
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of the payment files into unquoted string fields, without casting them."""
    lines = (
        _load_delivery(spark, data_dir).only(payment_csv.is_payment_file()).data_lines()
    )
    return payment_csv.extract_payment_fields(lines).select(
        "file_path", "line_no", "n_fields", *PAYMENT_COLUMNS
    )


TEXT_FIELDS_SQL = PARSED_LINES_SQL + f"""
SELECT file_path, line_no, len(fields) AS n_fields,
       {', '.join(f'v[{position}] AS {name}' for position, name in enumerate(PAYMENT_COLUMNS, 1))}
FROM checked WHERE is_payment_file
"""


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the lines that cannot be loaded with the payment schema, each with its rejection reason."""
    rejected_df = payment_csv.get_rejected_lines(
        payment_csv.validate_lines(_load_delivery(spark, data_dir))
    )
    with Versions.at(spark, output, "quarantine").publish() as version:
        return version.write("rejected", rejected_df)


REJECTED_LINES_SQL = PARSED_LINES_SQL + """
SELECT file_path, line_no, reason, if(reason = 'bad_number', first_bad, NULL) AS bad_column, line_text
FROM checked WHERE reason IS NOT NULL
"""


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in each CSV file from all of its values, and count missing values."""
    return untyped_csv.infer_types(_load_delivery(spark, data_dir))


INFERRED_TYPES_SQL = PARSED_LINES_SQL + f"""
SELECT file_path, column_no, column_name,
       CASE WHEN count(x) = 0 THEN 'double'
            WHEN bool_and(x IS NULL OR {IS_INTEGER_SQL.format('x')}) THEN 'bigint'
            WHEN bool_and(x IS NULL OR {IS_NUMBER_SQL.format('x')}) THEN 'double'
            WHEN bool_and(x IN {BOOLEAN_TOKENS}) THEN 'boolean' ELSE 'string' END AS data_type,
       count(x) AS n_present, count(v) - count(x) AS n_missing
FROM (
    SELECT *, v[column_no] AS x
    FROM (SELECT file_path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers)
    LEFT JOIN (SELECT file_path, v FROM checked WHERE len(v) <= len(names)) USING (file_path)
) GROUP BY 1, 2, 3
"""
