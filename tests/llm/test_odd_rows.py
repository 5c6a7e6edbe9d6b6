"""Every operator and pipeline stage on nulls, repeated rows and ids, blank and long texts, clashing columns, and no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from patent_tables.llm import (
    language,
    lines,
    mixing,
    packing,
    passages,
    perplexity,
    personal_data,
    simhash,
    token_counts,
    weighted_samples,
)

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("no tokenizer files", allow_module_level=True)

# Names that operators use for columns of their own.
CLASHING = "id mark _id _mark _keep _source _tokens _ratio fingerprint component tokens weight key piece length".split()
PROSE = "the quick brown fox jumps over one lazy dog while seven grey owls watch from a tall old tree"
OTHER = "in a quiet harbour town two sailors mend their nets and wait for the evening tide to turn"


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up rows: null id, id used twice, wholly repeated rows, no label, blank, null and long texts.
    rows = [
        (None, PROSE, "en", "a", 1),
        (1, PROSE, "en", "a", 1),
        (1, PROSE, "en", "a", 1),
        (1, OTHER, "en", "b", 1),
        (2, None, None, None, None),
        (3, "", "", "", 0),
        (4, " \n\t", None, "b", 3),
        (5, f"{OTHER}\n" * 4000, "en", None, None),
        (6, PROSE, None, "a", 1),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.select("*", *(F.lit("clash").alias(name) for name in CLASHING)).repartition(2)


def _model():
    return token_counts.read_tokenizer("piece_bpe_32k.model")


OPERATORS = {
    "quality": perplexity.judge_quality,
    "packing": lambda d: packing.pack_documents(d, token_counts.read_tokenizer("word_bpe_49k.json")),
    "mixing": mixing.mix,
    "near duplicates": simhash.near_duplicates,
    "token counts": lambda d: token_counts.count_tokens(d, _model()),
    "passages": passages.remove_repeated_passages,
    "lines": lines.drop_repeated_lines,
    "language": lambda d: language.predict_language(d, language.learn_profiles(d)),
    "personal data": personal_data.find_personal_data,
    "fingerprints": weighted_samples.compare_with_edits,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_a_result(odd, name):
    got = OPERATORS[name](odd)
    if name == "packing":  # one row per piece: the first stands for the document
        got = got.where("piece = 0")
    ids = [r["doc_id"] for r in got.select("doc_id").collect()]
    assert sorted(ids, key=lambda i: (i is None, i)) == [1, 1, 1, 2, 3, 4, 5, 6, None]
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_clashing_columns_keep_their_values(odd):
    for name, replaced in (("lines", ()), ("mixing", ("tokens", "weight"))):
        row = OPERATORS[name](odd).first()
        assert all(row[c] == "clash" for c in CLASHING if c not in replaced)


def test_one_row_of_each_group_stays(spark, odd):
    kept = corpus_pipeline.one_per_group(spark, odd.where("doc_id IS NOT NULL"), "").collect()
    # The blank texts are a group; so are the long text's repeated sentences and nothing else.
    assert [r["text"] for r in kept].count(PROSE) == 1
    assert sorted(r["doc_id"] for r in kept if r["text"] is None or not r["text"].strip()) == [2]
    assert all(r["doc_id"] == 1 for r in kept if r["text"] in (PROSE, OTHER))


def test_stages_take_odd_and_empty_tables(spark, odd):
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, "")
            assert result.columns == list(corpus_pipeline.COLUMNS)
            if name == "mixing":  # repeats documents that the targets want more of
                assert result.count() == sum(r["copies"] for r in mixing.mix(docs).select("copies").collect())
            else:
                assert result.count() <= docs.count()
        assert corpus_pipeline.packed(spark, docs, "").where("piece = 0").count() == docs.count()
