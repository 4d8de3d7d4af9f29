"""Profile full tables and write their schema documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from merchlake.defaults import TABLE_DESCRIPTIONS
from merchlake.functions.numbers import or_zero
from merchlake.operators.frames import union_by_name
from merchlake.operators.picks import top_per_key
from merchlake.operators.steps import try_run_all, run_all
from merchlake.plans.catalog.census import compute_column_stats
from merchlake.plans.catalog.columns import COLUMN_KEYS
from merchlake.plans.catalog.markdown import (
    format_json_key_line,
    render_schema_document,
)
from merchlake.plans.catalog.values import filter_enum_values
from merchlake.sources import files
from merchlake.sources.output import Output
from merchlake.sources.schemas import REPLICA_TABLES
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

# Null percentage thresholds above which a column is flagged as nullable or as having a high null rate.
NULLABLE_PCT, HIGH_NULL_PCT = 5, 30

# Documents list all JSON keys, but a column's example query extracts only this many of the most frequent.
MAX_EXAMPLE_JSON_KEYS = 8

DOCUMENTS = "documents"
PROFILE_COLUMNS = [
    *COLUMN_KEYS,
    *"position row_cnt null_cnt null_pct null_level distinct_cnt max_length key_role".split(),
]


def table_profiles(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    tables: Sequence[str] = REPLICA_TABLES,
    descriptions: Mapping[str, str] = TABLE_DESCRIPTIONS,
) -> DataFrame:
    """Profile every column without sampling: null counts, exact distinct count, maximum string length and key role.

    Also writes ``documents/<table>-schema.md`` for each table, with its description, partition column, types,
    samples, enum values, JSON keys and example queries. Tables that fail are reported and skipped.
    """
    profile_df, _ = document_tables(source, Output(spark, out), tables, descriptions)
    return profile_df.select(*PROFILE_COLUMNS)


def document_tables(
    source: Source,
    output: Output,
    tables: Sequence[str],
    descriptions: Mapping[str, str],
) -> tuple[DataFrame, list[str]]:
    """Write profiles and schema documents for ``tables``. Return the profiles and the names of the tables that succeeded."""
    spark = output.spark
    with working_folder(spark) as scratch_dir:
        stats_by_table, failures = try_run_all(
            spark,
            lambda name: _materialize_column_stats(
                name, read_table(spark, source, name), scratch_dir
            ),
            tables,
        )
        output.report(
            "table_profiles", documented=list(stats_by_table), failed=failures
        )
        if not stats_by_table:
            raise RuntimeError(f"no table could be profiled: {failures}")
        stats_df = union_by_name(stats_by_table.values())
        column_stats_df = stats_df.filter("json_key IS NULL").drop("json_key")
        json_keys_df = stats_df.filter("json_key IS NOT NULL").selectExpr(
            *COLUMN_KEYS, "json_key AS item", "row_cnt"
        )

        # Only a few rows per column are collected to the driver. JSON keys are unbounded, so executors write those lines.
        steps = {
            "profile": _build_profile(column_stats_df.drop("few_values")).toArrow,
            "codes": filter_enum_values(
                column_stats_df.select(
                    *COLUMN_KEYS, explode("few_values").alias("value")
                )
            ).collect,
            "examples": _select_example_keys(json_keys_df).collect,
            "key_lines": lambda: _write_key_lines(
                json_keys_df, list(stats_by_table), f"{scratch_dir}/keys"
            ),
        }
        profile, enum_rows, example_key_rows, key_line_dirs = run_all(
            spark, lambda step: steps[step](), steps
        ).values()
        column_rows = [
            Row(**column) for column in profile.sort_by("position").to_pylist()
        ]
        for name in stats_by_table:
            table_inputs = (
                [row for row in rows if row.table_name == name]
                for rows in (column_rows, enum_rows, example_key_rows)
            )
            document = render_schema_document(
                name, descriptions.get(name), *table_inputs
            )
            files.write_text(
                spark,
                output.path(f"{DOCUMENTS}/{name}-schema.md"),
                document,
                key_line_dirs[name],
            )
    profile = spark.createDataFrame(profile)
    output.replace_partitions("profiles", profile, "table_name")
    return profile, list(stats_by_table)


def _select_example_keys(json_keys_df: DataFrame) -> DataFrame:
    keyed_df = json_keys_df.withColumn("column", struct(*COLUMN_KEYS))
    return top_per_key(
        keyed_df, "column", [desc("row_cnt"), "item"], MAX_EXAMPLE_JSON_KEYS
    )


def _write_key_lines(
    json_keys_df: DataFrame, tables: list[str], output_dir: str
) -> dict[str, str]:
    """Write one line per JSON key in sorted order, and return each table's partition directory."""
    table_index = array_position(lit(tables), col("table_name")).alias("table")
    lines_df = json_keys_df.select(table_index, format_json_key_line().alias("line"))
    lines_df.orderBy("table", "line").write.partitionBy("table").text(output_dir)
    return {name: f"{output_dir}/table={index}" for index, name in enumerate(tables, 1)}


def _materialize_column_stats(
    table_name: str, df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Materialize `compute_column_stats` so the table is scanned once and read errors are isolated to this step."""
    return materialize(
        compute_column_stats(df).select(lit(table_name).alias("table_name"), "*"),
        scratch_dir,
    )


def _build_profile(column_stats_df: DataFrame) -> DataFrame:
    column_name = col("column_name")
    null_pct = col("null_pct")
    null_level = (
        when(null_pct > HIGH_NULL_PCT, "high")
        .when(null_pct > NULLABLE_PCT, "nullable")
        .otherwise("")
    )
    key_role = (
        when(column_name.isin("id", "_id"), "PK")
        .when(column_name.endswith("_id"), "FK")
        .otherwise("")
    )
    return (
        column_stats_df.withColumn("null_cnt", expr("row_cnt - value_cnt"))
        .withColumn("null_pct", or_zero(expr("try_divide(100 * null_cnt, row_cnt)")))
        .withColumns({"null_level": null_level, "key_role": key_role})
    )
