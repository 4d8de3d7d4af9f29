import pyarrow.parquet as pq

from merchlake.cli import main
from merchlake.llm.__main__ import AREAS
from tests.llm.corpora import read_rows


def test_runs_job_by_name_and_saves_result(spark, tiny_lake, out):
    main(["exact_copies", tiny_lake, "--save", out], AREAS)
    assert pq.read_table(out).num_rows == len(read_rows(tiny_lake, "documents"))
