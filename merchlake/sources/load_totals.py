"""Pre-aggregated totals per load, so that metrics over a table's full history do not rescan old rows.

Like the load index, they are only an optimization: loads added or changed since the last refresh are aggregated at
read time, and removed loads are excluded.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from merchlake.sources.load_index import resolve_index_output
from merchlake.sources.loads import LoadSummaries, list_loads
from merchlake.sources.output import Output
from merchlake.sources.tables import Source


@dataclass(frozen=True)
class LoadTotals:
    """Per-load totals stored as ``name``. ``add_up`` aggregates rows of ``table`` into ``load`` and ``columns``.

    Duplicate rows share a load day but may be in different files, so totals for a table with duplicates
    (``has_copies``) are only available while it is partitioned by load day.
    """

    name: str
    table: str
    columns: str
    add_up: Callable[[DataFrame], DataFrame]
    has_copies: bool = False

    def refresh(self, source: Source, output: Output) -> None:
        """Update the stored totals for new or changed loads."""
        if not self.has_copies or list_loads(output.spark, source, self.table).by_day:
            self._stored(output).refresh(source, [self.table])

    def current(self, spark: SparkSession, source: Source) -> DataFrame | None:
        """Return up-to-date totals for all loads, or None if the source has no usable stored totals."""
        index_output = resolve_index_output(spark, source)
        if not index_output or not (summaries := self._stored(index_output)).covers(
            self.table
        ):
            return None
        loads = list_loads(spark, source, self.table)
        if self.has_copies and not loads.by_day:
            return None
        return summaries.current(self.table, loads).drop("load").dropna(how="all")

    def _stored(self, output: Output) -> LoadSummaries:
        return LoadSummaries(
            output, self.name, self.columns, lambda _, df: self.add_up(df)
        )
