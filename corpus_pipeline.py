"""Build training sequences from raw documents: toxicity and language filters, line and near dedup, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
previous stage's output. All stages except the last return exactly their input columns, including any extra ones.
Texts are never truncated, and empty input produces empty output. A stage's result may depend on tables in its
optional ``scratch`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, crc32, explode, length

from merchlake.llm.jobs import load_corpus_tokenizer, train_toxicity_from_labels
from merchlake.llm.language_id import train_language_model
from merchlake.llm.line_dedup import drop_boilerplate_lines
from merchlake.llm.packing import bucket_without_shuffle, split_into_chunks
from merchlake.llm.simhash import drop_near_duplicates
from merchlake.llm.toxicity import THRESHOLD
from merchlake.sources.output import Output
from merchlake.sources.scratch import working_folder
from merchlake.sources.tables import read_table

# Below this score, no language accounts for a third of the text, or the text is too short to classify.
MIN_LANGUAGE_SCORE = 1 / 3


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: str | None = None
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``; null and empty texts are kept.

    Duplicate rows are either all kept or all dropped.
    """
    model = train_toxicity_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < THRESHOLD)


def drop_unidentified(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: str | None = None
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including null texts and texts without letters.

    Duplicate rows are either all kept or all dropped. If no document has a language label, all rows are kept.
    """
    model = train_language_model(docs)
    return (
        docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
        if model.languages
        else docs
    )


def strip_boilerplate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: str | None = None
) -> DataFrame:
    """Remove each source's boilerplate lines from its documents, and recompute ``n_chars`` if the column exists.

    Exact duplicates and repeated rows count as one page, and near duplicates keep their shared lines, so the next stage
    can choose among complete texts. A document is dropped only if its remaining text is null or blank.
    """
    stripped_df = drop_boilerplate_lines(
        docs, "source", scratch=scratch, copies_vote_once=True, spare_near_copies=True
    )
    # Filter with explode: predicate pushdown of a plain filter would strip every text twice.
    non_blank_df = stripped_df.withColumn(
        "text", explode(F.filter(array("text"), lambda text: text.rlike(r"\S")))
    )
    return (
        non_blank_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else non_blank_df
    )


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: str | None = None
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact and near duplicates."""
    return drop_near_duplicates(docs, scratch=scratch)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: str | None = None
) -> DataFrame:
    """Pack documents without a shuffle, returning one row per training sequence with its ``tokens`` and checksum.

    Every row is packed, including duplicates. A null or empty text encodes to just the EOS token.
    """
    return bucket_without_shuffle(
        split_into_chunks(docs, load_corpus_tokenizer())
    ).withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the sequences.

    Each stage is written to ``out`` under its name and read back, so executor loss never recomputes an earlier stage.
    The output row count of each stage is reported, and scratch data is cleaned up.
    """
    output = Output(spark, out)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        with working_folder(spark) as scratch:
            docs, stage_metrics = output.write_measured(
                name, stage(spark, docs, sf_dir, scratch), {name: count("*")}
            )
        row_counts |= stage_metrics
    output.report("corpus_pipeline", **row_counts)
    return docs
