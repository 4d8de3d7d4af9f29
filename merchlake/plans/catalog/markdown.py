"""Render schema documents as Markdown. `merchlake.plans.catalog.documents` parses the same format."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, Row
from pyspark.sql.functions import format_string, regexp_replace

from merchlake.plans.catalog.columns import identifier, literal
from merchlake.plans.catalog.types import JSON_TYPE
from merchlake.sources.schemas import LOAD_DAY_FORMATS

# Line prefixes for table-level metadata.
TABLE_METADATA_PREFIXES = {
    "description": "- Description: ",
    "partition_column": "- Partition: ",
    "pk_column": "- Key: ",
    "row_cnt": "- Rows: ",
}
DEFAULT_DESCRIPTION = "{} 테이블 데이터."

ENUM_HEADING = "**Enum values:**"
LINE_BREAK_PATTERN = r"[\r\n]"
NULL_NOTES = {"nullable": "(nullable)", "high": "⚠️ NULL"}

# Descriptions keyed by full column name or by the suffix after its last underscore.
COLUMN_DESCRIPTIONS = {
    "created_at": "When the row was created",
    "updated_at": "When the row last changed",
    "deleted_at": "When the row was deleted; null while it is live",
    "log_date": "Load day",
    "dt": "Load day",
    "status": "Status code",
    "type": "Type code",
    "country": "Country code",
    "currency": "Currency code",
    "amount": "Amount of money",
    "price": "Amount of money",
    "fee": "Amount of money",
    "discount": "Amount of money",
    "quantity": "Number of units",
    "qty": "Number of units",
}


def render_schema_document(
    table_name: str,
    description: str | None,
    columns: Sequence[Row],
    enum_rows: Sequence[Row],
    json_key_rows: Sequence[Row],
) -> str:
    """Render a table's Markdown document from its column profiles, enum values and example JSON keys.

    If there are JSON keys, the document ends with their heading so `format_json_key_line` output can be appended.
    """
    enum_values = defaultdict(list)
    json_keys = defaultdict(list)
    for row in sorted(enum_rows, key=lambda row: (row.column_name, row.value)):
        enum_values[row.column_name].append(_replace_line_breaks(row.value))
    for row in sorted(json_key_rows, key=lambda row: (row.column_name, row.position)):
        json_keys[row.column_name].append(_replace_line_breaks(row.item))

    nullable_columns = sorted(
        (column for column in columns if column.null_level),
        key=lambda column: -column.null_pct,
    )
    metadata = {
        "description": _replace_line_breaks(
            description or DEFAULT_DESCRIPTION.format(table_name)
        ),
        "partition_column": _find_load_day_column(columns),
        "pk_column": next(
            (column.column_name for column in columns if column.key_role == "PK"), None
        ),
        "row_cnt": f"{columns[0].row_cnt:,}",
    }
    sections = {
        f"# {table_name}": [
            TABLE_METADATA_PREFIXES[field] + value
            for field, value in metadata.items()
            if value
        ],
        "## Columns": ["| column | type | sample | description |", "|---|---|---|---|"]
        + [
            _format_column_row(column, column.column_name in enum_values)
            for column in columns
        ],
        "## Notes": [
            f"- `{column.column_name}`: {column.null_pct:.0f}% null"
            for column in nullable_columns
        ]
        or ["- No column is often null."],
        ENUM_HEADING: [
            f"- `{name}`: {' / '.join(values)}" for name, values in enum_values.items()
        ],
        "## Example look-ups": [
            f"```sql\n{query};\n```"
            for query in _generate_example_queries(
                table_name, columns, enum_values, json_keys
            )
        ],
    }
    document = "\n".join(
        f"{heading}\n\n" + "\n".join(lines) + "\n"
        for heading, lines in sections.items()
        if lines
    )
    return f"{document}\n## JSON keys\n\n" if json_keys else document


def format_json_key_line() -> Column:
    """Format a Markdown bullet for the JSON key ``item``, with its ``column_name`` and ``row_cnt``."""
    line = format_string("- `%s` has `%s` in %d rows", "column_name", "item", "row_cnt")
    return regexp_replace(line, LINE_BREAK_PATTERN, " ")


def _replace_line_breaks(text: str) -> str:
    return re.sub(LINE_BREAK_PATTERN, " ", text)


def _find_load_day_column(columns: Sequence[Row]) -> str | None:
    return next(
        (
            column.column_name
            for column in columns
            if column.column_name in LOAD_DAY_FORMATS
        ),
        None,
    )


def _format_column_row(column: Row, is_enum: bool) -> str:
    name = column.column_name
    if column.key_role:
        summary = (
            "Identifier (PK)"
            if column.key_role == "PK"
            else f"Points to {name.removesuffix('_id')} (FK)"
        )
    elif column.inferred_type == JSON_TYPE:
        summary = "JSON text"
    else:
        summary = COLUMN_DESCRIPTIONS.get(name) or COLUMN_DESCRIPTIONS.get(
            name.rpartition("_")[2], "Code" if is_enum else ""
        )
    description = f"{summary} {NULL_NOTES.get(column.null_level, '')}".strip()
    sample = _replace_line_breaks(column.sample_value).replace("|", "\\|")
    return f"| `{name}` | {column.inferred_type} | {sample} | {description} |"


def _generate_example_queries(
    table_name: str,
    columns: Sequence[Row],
    enum_values: Mapping[str, list[str]],
    json_keys: Mapping[str, list[str]],
) -> Iterator[str]:
    """Yield example Spark SQL queries: a row preview, counts by enum value and by load day, and JSON field extraction."""
    quoted_table = identifier(table_name)
    column_names = [column.column_name for column in columns]
    load_day_col = _find_load_day_column(columns)
    from_latest_sql = f"FROM {quoted_table}" + (
        f"\nWHERE {load_day_col} = (SELECT max({load_day_col}) FROM {quoted_table})"
        if load_day_col
        else ""
    )

    yield f"SELECT *\n{from_latest_sql}\nLIMIT 100"
    if enum_col := next(
        (identifier(column) for column in column_names if column in enum_values), None
    ):
        yield f"SELECT {enum_col}, count(*) AS row_cnt\n{from_latest_sql}\nGROUP BY 1\nORDER BY 2 DESC"
    if load_day_col:
        yield f"SELECT {load_day_col}, count(*) AS row_cnt\nFROM {quoted_table}\nGROUP BY 1\nORDER BY 1 DESC\nLIMIT 7"
    for column, keys in json_keys.items():
        json_tuple_sql = (
            f"json_tuple({identifier(column)}, {', '.join(map(literal, keys))})"
        )
        aliases = ", ".join(map(identifier, keys))
        yield f"SELECT {identifier(column_names[0])},\n  {json_tuple_sql}\n  AS ({aliases})\n{from_latest_sql}\nLIMIT 100"
