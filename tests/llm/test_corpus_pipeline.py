from collections import defaultdict
from pathlib import Path

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    encode_reference,
    prose,
    read_rows,
    table,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.results import report, rows, read_stored_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_previous_stage_output(spark, small_lake, out):
    sequences = (
        corpus_pipeline.run(spark, small_lake, out).orderBy("doc_id", "start").collect()
    )

    tables = [
        read_rows(small_lake, "documents"),
        *(read_stored_rows(out, name) for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert all(rows[0].keys() == tables[0][0].keys() for rows in tables)
    raw, non_toxic, lang_identified, stripped, deduplicated = (
        {row["doc_id"]: row for row in rows} for rows in tables
    )
    toxic_ids, clean_ids = (
        {
            row["doc_id"]
            for row in read_rows(small_lake, "labels")
            if row["toxic"] == label
        }
        for label in (1, 0)
    )
    assert len(toxic_ids & non_toxic.keys()) < 0.1 * len(toxic_ids)
    assert len(clean_ids & non_toxic.keys()) > 0.98 * len(clean_ids)
    assert 0.98 * len(non_toxic) < len(lang_identified) and all(
        raw[doc_id] == row for doc_id, row in lang_identified.items()
    )
    assert (
        stripped.keys() == lang_identified.keys() <= non_toxic.keys()
        and stripped != lang_identified
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stripped.values())
    texts_before, texts_after = (
        {row["text"] for row in stage.values()} for stage in (stripped, deduplicated)
    )
    assert len(texts_after) == len(deduplicated) < len(texts_before)

    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        tokens_by_doc[sequence.doc_id] += unpack_token_ids(sequence.tokens)
    assert tokens_by_doc == {
        doc_id: encode_reference(stripped[doc_id]["text"]) for doc_id in deduplicated
    }
    assert report(out, "corpus_pipeline")["packing"] == len(sequences)


def test_all_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, tiny_lake, out
):
    documents = [tuple(row.values()) for row in read_rows(tiny_lake, "documents")]
    long_text = (
        "\n".join(text for _, text, lang, *_ in documents if lang == "de").title() * 20
    )
    documents += [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [(None, long_text, "de", None, None)] * 2 + [
        (2000, "только чужое письмо", None, "src1", 1)
    ]
    input_df = with_conflicting_columns(table(spark, documents, DOCUMENTS_SCHEMA))

    labels_df = table(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
    sequences_df = corpus_pipeline.run(
        spark, {"documents": input_df, "labels": labels_df}, out
    )

    assert len(read_stored_rows(out, "toxicity")) == len(documents)
    deduplicated = read_stored_rows(out, "simhash_near_dedup")
    assert list(deduplicated[0]) == input_df.columns
    assert not {1000, 1001, 1002, 1003, 2000} & {row["doc_id"] for row in deduplicated}
    assert [row["text"] for row in deduplicated if row["doc_id"] is None] == [long_text]
    assert sequences_df.filter("start = 0").count() == len(deduplicated)


def test_packs_one_of_three_duplicates_in_small_source_and_cleans_up_temp_files(
    spark, out
):
    documents = [
        (n, f"{prose(80, max(n, 2))}\nMenu", None, "small") for n in range(40)
    ] + [(40, "Menu", None, "small")]
    tables = {
        "documents": table(spark, documents, DOCUMENTS_SCHEMA).drop("n_chars"),
        "labels": table(spark, [], LABELS_SCHEMA),
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))

    sequences_df = corpus_pipeline.run(spark, tables, out)

    assert rows(sequences_df.select("doc_id").distinct()) == [(0,), *zip(range(3, 40))]
    first_doc_tokens = [
        token_id
        for _, tokens in rows(sequences_df.filter("doc_id = 0"), "start", "tokens")
        for token_id in unpack_token_ids(tokens)
    ]
    assert first_doc_tokens == encode_reference(prose(80, 2))
    assert list(read_stored_rows(out, "line_dedup")[0]) == tables["documents"].columns
    assert set(checkpoint_dir.glob("*")) == paths_before


def test_boilerplate_removal_preserves_near_duplicate_text_in_small_source(spark):
    shared_text = "\n".join(prose(60, 100 + n) for n in range(4))
    bodies = [f"{shared_text}\nViews {n}" if n < 4 else prose(80, n) for n in range(40)]
    input_df = table(
        spark,
        [(n, f"{body}\nMenu", None, "small", 0) for n, body in enumerate(bodies)],
        DOCUMENTS_SCHEMA,
    )
    assert rows(
        corpus_pipeline.strip_boilerplate(spark, input_df, ""), "doc_id", "text"
    ) == list(enumerate(bodies))


def test_handles_empty_input(spark):
    tables = {
        "documents": table(spark, [], DOCUMENTS_SCHEMA),
        "labels": table(spark, [], LABELS_SCHEMA),
    }
    assert corpus_pipeline.run(spark, tables).collect() == []
