"""Jobs that run each operator on the corpus tables with its production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
)

from merchlake.llm.best_fit import split_long_documents, pack_chunks, assemble_sequences
from merchlake.llm.embedding_dedup import cluster_embeddings
from merchlake.llm.exact_dedup import find_exact_duplicates
from merchlake.llm.filter_audit import audit_filters
from merchlake.llm.hard_negatives import mine_hard_negatives
from merchlake.llm.html_extraction import extract_main_text
from merchlake.llm.language_id import train_language_model
from merchlake.llm.line_dedup import drop_boilerplate_lines
from merchlake.llm.packing import bucket_chunks, split_into_chunks
from merchlake.llm.sentence_pieces import PieceCodec
from merchlake.llm.simhash import cluster_by_simhash
from merchlake.llm.text_filters import TEXT_FILTERS, evaluate_text_filters
from merchlake.llm.token_files import read_token_files, write_token_files
from merchlake.llm.tokenizer import DocumentTokenizer, get_vocabulary_path
from merchlake.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from merchlake.operators.skew import find_hot_keys
from merchlake.sources.output import Output
from merchlake.sources.scratch import materialize, working_folder
from merchlake.sources.tables import Source, read_table

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
WORD_VOCABULARY = "word_bpe_49k.json"

NUM_FOLDS = 5

ANCHOR_INTERVAL = 100


def piece_round_trip(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check whether decoding them reproduces the text."""
    codec = PieceCodec(get_vocabulary_path(PIECE_MODEL, tokenizer_dir))
    encoded = read_table(spark, source, "documents").select(
        "doc_id", "text", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("long").alias("n_pieces"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


def simhash_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, source, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def documents_without_boilerplate(spark: SparkSession, source: Source) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the lines dropped."""
    documents = read_table(spark, source, "documents").select(
        "doc_id", "source", "text"
    )
    return drop_boilerplate_lines(documents, "source", count_as="lines_dropped")


def exact_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the canonical id among documents with identical text."""
    return find_exact_duplicates(read_table(spark, source, "documents"))


def token_file_index(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files under ``tokens``, then read back each document's location and checksum."""
    tokens_dir = Output(spark, out).path("tokens")
    write_token_files(
        read_table(spark, source, "documents"),
        tokens_dir,
        load_corpus_tokenizer(tokenizer_dir),
    )
    return _with_checksum(read_token_files(spark, tokens_dir))


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold of documents and labels."""
    documents, labels = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    model = train_toxicity_from_labels(
        documents.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def embedding_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each vector's near-duplicate count and whether it has the smallest id in its cluster."""
    clusters = cluster_embeddings(read_table(spark, source, "embeddings"))
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language and spans with a model trained without the held-out fold."""
    documents = read_table(spark, source, "documents")
    prediction = train_language_model(documents.filter(~_is_held_out())).identify(
        "text"
    )
    labelled = documents.select(
        "doc_id", _is_held_out().alias("held_out"), prediction.alias("found")
    )
    return labelled.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def packed_sequences(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence packing plan: one row per document chunk, with a checksum instead of token ids."""
    chunks = split_into_chunks(
        read_table(spark, source, "documents"), load_corpus_tokenizer(tokenizer_dir)
    )
    packed = bucket_chunks(_with_checksum(chunks))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the main text of each page and its length."""
    return extract_main_text(read_table(spark, source, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def filter_interactions(spark: SparkSession, source: Source) -> DataFrame:
    """Report per language what each text filter removes at each step of every ordering, and how much is good or toxic.

    The filters are A to E of `TEXT_FILTERS`. Documents without a language are grouped under ``part`` ''. A document is
    good or toxic if any of its labels marks it as such; unlabelled documents are neither.
    """
    documents = read_table(spark, source, "documents")
    label_aggs = (
        bool_or(col(label) == 1).alias(name)
        for name, label in (("good", "quality"), ("toxic", "toxic"))
    )
    labels = read_table(spark, source, "labels").groupBy("doc_id").agg(*label_aggs)
    with working_folder(spark) as scratch:
        filter_results = evaluate_text_filters(
            documents, {"part": coalesce("lang", lit(""))}, scratch
        )
        labelled = (
            find_hot_keys(documents, "doc_id")
            .renamed("doc_id", ["origin"])
            .join(filter_results, labels, "left")
        )
        return materialize(
            audit_filters(labelled, list(TEXT_FILTERS), "part", ["good", "toxic"])
        )


def best_fit_plan(
    spark: SparkSession, source: Source, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position and checksum after best-fit packing into sequences of 2,048 word tokens."""
    packed = pack_chunks(
        _with_checksum(_load_token_chunks(spark, source, tokenizer_dir))
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def best_fit_sequences(
    spark: SparkSession,
    source: Source,
    *,
    out: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the sequences of `best_fit_plan` with their tokens and document boundaries, ready for training."""
    with working_folder(spark) as scratch:
        sequences = assemble_sequences(
            pack_chunks(
                _load_token_chunks(spark, source, tokenizer_dir), scratch=scratch
            )
        )
        return Output(spark, out).write("best_fit_sequences", sequences)


def hard_negative_triples(
    spark: SparkSession, source: Source, *, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine the top five positives, each with five hard negatives, for one in every ``anchor_every`` vectors."""
    return mine_hard_negatives(
        read_table(spark, source, "embeddings"), col("vec_id") % anchor_every == 0
    )


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> DocumentTokenizer:
    """Load the tokenizer for the training corpus."""
    return DocumentTokenizer(
        get_vocabulary_path(TOKEN_VOCABULARY, tokenizer_dir), END_ID
    )


def train_toxicity_from_labels(
    documents: DataFrame, labels: DataFrame
) -> ToxicityModel:
    """Train a model with the documents labelled toxic as positives. Other labels only inform the class prior.

    Null labels are ignored, and a document with conflicting labels counts as toxic. If no document is labelled
    non-toxic, the prior is estimated from the texts.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    prior = doc_labels.select(avg((col("toxic") == 1).cast("int"))).first()[0]
    return train_toxicity_model(
        documents, labels.filter(col("toxic") == 1), None if prior == 1 else prior
    )


def _is_held_out() -> Column:
    """Return whether a row is in the held-out fold, based on a hash of its id. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        0
    )


def _load_token_chunks(
    spark: SparkSession, source: Source, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer = DocumentTokenizer(
        get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir), END_ID
    )
    return split_long_documents(read_table(spark, source, "documents"), tokenizer)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
