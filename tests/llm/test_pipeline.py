"""Tests for the corpus pipeline. The documents and the phone number are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.llm import bpe
from footfall.llm.pseudonyms import Pseudonymiser
from footfall.llm.settings import load_default_ranks, get_pseudonym_key
from tests.awkward import arrow_table
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, replaced string"
BENCHMARK_TEXT = generate_text(99, 30)


def make_document_rows(texts):
    return [
        (doc_id, text, None, "web", len(text or ""), "mine", "mine")
        for doc_id, text in texts
    ]


def corpus(folder, texts):
    pq.write_table(
        arrow_table(make_document_rows(texts), SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        arrow_table([(1, BENCHMARK_TEXT)], "item_id bigint, text string"),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = generate_text(1, 300)
    pii_text = f"{generate_text(2, 100)} call +1 (202) 555-0143"
    long_text = generate_text(3, 3000)
    low_quality = " | ".join(generate_text(4, 100).split())
    contaminated = f"{generate_text(5, 100)} {BENCHMARK_TEXT}"
    texts = [
        clean,
        pii_text,
        long_text,
        low_quality,
        contaminated,
        clean.capitalize(),
        f"{clean} more",
        None,
        "",
    ]
    tokens = corpus_pipeline.run(
        spark, corpus(tmp_path, [*enumerate(texts), (0, clean)])
    )
    masked = Pseudonymiser(get_pseudonym_key(spark)).rewrite(pii_text)[0]
    assert masked != pii_text
    assert collect_sorted_rows(
        bpe.decode(tokens, load_default_ranks()), "doc_id", "decoded", "round_trip_ok"
    ) == [
        (0, clean, True),
        (1, masked, True),
        (2, long_text, True),
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("jaccard_join", [None, 1, 2, 3]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("bpe", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, kept_ids):
    texts = {None: generate_text(1, 99), 1: None, 2: "", 3: generate_text(2, 3000)}
    docs = table(spark, make_document_rows([*texts.items(), (3, texts[3])]), SCHEMA)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus(tmp_path, []))
    if name == "bpe":
        assert collect_sorted_rows(result, "doc_id", "round_trip_ok") == [
            (doc_id, True) for doc_id in kept_ids
        ]
    else:
        assert collect_sorted_rows(result) == make_document_rows(
            (doc_id, texts[doc_id]) for doc_id in kept_ids
        )


def test_cli_rejects_default_key_without_trial_flag(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    args = [corpus(tmp_path, [(1, generate_text(1, 99))]), str(tmp_path / "tokens")]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)
    assert "to a secret key" in capsys.readouterr().err
    corpus_pipeline.main([*args, "--trial"])
    assert pq.read_table(tmp_path / "tokens")["doc_id"].to_pylist() == [1]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, [])).collect() == []
