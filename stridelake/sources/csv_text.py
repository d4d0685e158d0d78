"""Parse CSV files with differing headers, aligning fields by column name.

Spark's CSV reader matches columns by position, so files with reordered or missing columns would
be silently misaligned. These functions take a DataFrame with one file per row, in a `body`
column, and resolve each field against that file's header.

A leading byte order mark is dropped, lines end in LF or CRLF, and blank lines are skipped. The
first line is the header. A double-quoted field may contain commas and doubled quotes, but
multiline fields are not supported. Missing and empty fields are null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 65_536

HEADER_PATTERN = r"\A\x{FEFF}?+(?: *+\n)*+([^\n]*+)\n?"
BLOCK_PATTERN = rf"(?s).{{1,{BLOCK_CHARACTERS}}}+[^\n]*+\n?"
NON_BLANK_LINE_PATTERN = r"(?md)^ *+[^ \n]"
FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?![^,])|([^,]*+))'


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    # A line never contains a line feed, so it is a safe replacement for commas outside quotes.
    unquoted = (
        rf"""regexp_replace(concat(',', {line_col}), r'{FIELD_PATTERN}', '\n$1$2')"""
    )
    return F.expr(rf"""
        IF(contains({line_col}, '"'),
           split(substr(replace({unquoted}, '""', '"'), 2), '\n'),
           split({line_col}, ','))""")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add `header` (the column names, or null if absent) and `data` (the remaining text)."""
    normalized_df = files_df.withColumn("_text", F.expr(r"replace(body, '\r\n', '\n')"))
    split_df = normalized_df.withColumns(
        {
            "_head": F.regexp_extract("_text", HEADER_PATTERN, 1),
            "data": F.regexp_replace("_text", HEADER_PATTERN, ""),
        }
    )
    header = F.when(F.expr("trim(_head) != ''"), split_fields("_head"))
    return split_df.withColumn("header", header).drop("_text", "_head")


def data_row_count() -> Column:
    """Count the data rows in each file. Requires the `data` column added by `with_header`."""
    return F.regexp_count("data", F.lit(NON_BLANK_LINE_PATTERN)).cast("bigint")


def split_lines(
    files_df: DataFrame,
    file_cols: Mapping[str, Column] | None = None,
    spread: bool = True,
) -> DataFrame:
    """Explode files into one row per `line`, with `fields`, `header` and the file's other columns.

    Every file yields at least one row; `line` is null on rows with no data. The `file_cols`
    expressions may reference the header and are not re-evaluated for each line. Files are split
    into blocks and rebalanced across partitions, so a large file does not cause a straggler task.
    Callers that keep little of each line should pass `spread=False` to skip that shuffle.
    """
    blocks_df = (
        with_header(files_df)
        .withColumn(
            "_block",
            F.explode_outer(F.regexp_extract_all("data", F.lit(BLOCK_PATTERN), 0)),
        )
        .drop("body", "data")
    )
    blocks_df = (blocks_df.hint("rebalance") if spread else blocks_df).withColumns(
        dict(file_cols or {})
    )
    lines_df = blocks_df.withColumn(
        "line", F.explode_outer(F.split("_block", "\n"))
    ).drop("_block")
    normalized_df = lines_df.withColumn(
        "line", F.expr("IF(trim(line) = '', NULL, line)")
    )
    return normalized_df.withColumn("fields", split_fields("line"))


def header_index(name_expr: str) -> Column:
    """Return the first zero-based header index of a name (an SQL expression), or -1 if absent."""
    return F.expr(f"CAST(array_position(header, {name_expr}) AS INT) - 1")


def field_at(index_expr: str) -> Column:
    return F.expr(f"nullif(get(fields, {index_expr}), '')")


def parse_csv_rows(files_df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Return one row per data line, with a string column per (name: header) in `column_map`.

    Other file columns are preserved, `line` is the raw text, and the `extra_columns` map holds
    the fields of all unmapped headers.
    """
    known_headers = ", ".join(f"'{header}'" for header in column_map.values())
    extra_headers = f"array_except(header, array({known_headers}))"
    file_cols = {
        f"_at_{name}": header_index(f"'{header}'")
        for name, header in column_map.items()
    }
    file_cols["_other_names"] = F.expr(extra_headers)
    file_cols["_other_at"] = F.expr(
        f"transform({extra_headers}, name -> CAST(array_position(header, name) AS INT) - 1)"
    )
    extra_columns = F.expr("""
        IF(size(_other_at) > 0,
           map_from_arrays(_other_names, transform(_other_at, i -> nullif(get(fields, i), ''))),
           NULL)""")
    return (
        split_lines(files_df, file_cols)
        .filter("line IS NOT NULL")
        .select(
            *(column for column in files_df.columns if column != "body"),
            *(field_at(f"_at_{name}").alias(name) for name in column_map),
            extra_columns.alias("extra_columns"),
            "line",
        )
    )
