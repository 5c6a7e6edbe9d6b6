"""Text operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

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
    word_bpe,
)
from patent_tables.llm.words import Words, bounded_batches, split_words, word_grams

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, mark int"


def made_up_texts() -> list[str | None]:
    """Invented texts: repeats, shared lines and passages, blanks, nulls and one long text."""
    rng = random.Random(7)
    words = [rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice(["", "n", "st", "É"]) for _ in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, line = prose(50), prose(5)
    texts = [f"{prose(20)}\n{line}\n{prose(30)}" for _ in range(12)]
    texts += [f"{prose(15)} {passage} {prose(9)}" for _ in range(3)] + [prose(80)] * 4
    return [*texts, prose(6000), line.upper(), passage, "", " \n\t\n", None, "a b c a b c a b", "x", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", "de", None][i % 3], f"s{i % 4}", None, "clash", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(made_up_texts())}


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_lines_stay_only_in_their_first_document(docs, texts):
    strip = " \t\n\r\x0b\x0c"
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(strip))
    first = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            first.setdefault(key(line), i)
    got = rows(lines.drop_repeated_lines(docs))
    for i, text in texts.items():
        kept = [x for x in text.split("\n") if len(key(x)) < 10 or first[key(x)] == i]
        assert (got[i]["text"] or "") == "\n".join(kept)
        assert got[i]["n_dropped"] == len(text.split("\n")) - len(kept)
        assert got[i]["id"] == "clash"


def test_repeated_passages_lose_all_covered_words(docs, texts):
    split = {i: WORD.findall(t) for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 35]) for w in split.values() for k in range(len(w) - 34))
    got = rows(passages.remove_repeated_passages(docs))
    for i, words in split.items():
        gone = {j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        assert got[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def test_golay_keys_meet_for_all_pairs_within_two_bits():
    rng = np.random.default_rng(3)
    a = rng.integers(-(2**63), 2**63 - 1, 3000, dtype=np.int64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 3000)).astype(np.uint64)
    b = (a.view(np.uint64) ^ flips[0] ^ flips[1]).view(np.int64)
    keys = [set(zip(*(x.tolist() for x in simhash.fuzzy_keys(x)))) for x in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(3000))


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    prints = {i: simhash.simhash(t.encode()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:  # long enough for any chain
        for i in texts:
            for j in texts:
                if (prints[i] ^ prints[j]).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    got = rows(simhash.near_duplicates(docs))
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_measures_of_quality(docs, texts):
    got = rows(perplexity.judge_quality(docs))
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 999 else None
        if covered is not None:
            assert got[i]["n_repeat_words"] == len(covered)
        assert (got[i]["n_words"], got[i]["word_chars"]) == (len(words), sum(map(len, words)))
        assert got[i]["base_failed"] or len(words) >= 50


def test_single_texts_do_not_set_their_own_band(spark):
    # Made-up texts: plain ones in one language, and noise that is the only text of its language and length.
    rng = random.Random(4)
    words = ["".join(rng.choices(["ka", "to", "mi", "ru"], k=3)) for _ in range(64)]
    noise = lambda n: " ".join("".join(chr(rng.randint(33, 126)) for _ in range(7)) for _ in range(n))
    data = [(i, " ".join(rng.choices(words, k=100)), "aa") for i in range(200)]
    data += [(900, noise(100), "bb"), (901, noise(3000), "aa")]
    got = rows(perplexity.judge_quality(spark.createDataFrame(data, "doc_id long, text string, lang string")))
    assert not got[900]["base_failed"] and not got[901]["base_failed"]
    assert not got[900]["kept"] and not got[901]["kept"]
    assert sum(got[i]["kept"] for i in range(200)) > 190


def test_size_classes_pack_like_single_pieces():
    rng = random.Random(5)
    for _ in range(50):
        capacity = rng.randint(1, 40)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 60))), reverse=True)
        gaps: list[int] = []
        for length in lengths:  # plain best fit, one piece at a time
            room = min((g for g in gaps if g >= length), default=None)
            if room is not None:
                gaps.remove(room)
            gaps.append((room or capacity) - length if room is not None else capacity - length)
        assert packing.match_sizes(dict(Counter(lengths)), capacity)[1] == len(gaps)


def test_languages_are_told_apart_by_their_letters(spark, docs):
    # Two invented languages with different syllables, and a text that mixes them.
    rng = random.Random(1)
    say = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "to", "mi", "ru"], ["sch", "err", "und", "ög"]
    data = [(i, say(one if i % 2 else two, 40), "odd" if i % 2 else "even") for i in range(40)]
    profiles = language.learn_profiles(spark.createDataFrame(data, "doc_id long, text string, lang string"))
    new = [(0, say(one, 30)), (1, say(two, 30)), (2, say(one, 30) + " " + say(two, 10)), (3, "12 !"), (4, None)]
    got = rows(language.predict_language(spark.createDataFrame(new, "doc_id long, text string"), profiles))
    assert [got[i]["lang_pred"] for i in range(5)] == ["odd", "even", "odd", "und", "und"]
    assert got[0]["score"] == 1 and 0.6 < got[2]["score"] < 0.9


def test_rows_keep_their_own_language_whatever_their_id(spark):
    # Three invented languages; texts without an id, with a shared one, and one that mixes all three.
    rng = random.Random(2)
    say = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "err", "und", "ög"], "cc": ["zy", "wix", "qe", "vj"]}
    data = [(i, say(parts[name], 40), name) for i in range(20) for name in parts]
    mixed = " ".join(say(p, n) for p, n in zip(parts.values(), (40, 30, 30)))
    data += [(None, say(parts["aa"], 30), None), (99, say(parts["bb"], 30), None), (99, "12 !", None), (100, mixed, None)]
    table = spark.createDataFrame([(*r, "s", 1) for r in data], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.known_language(spark, table, "").where("doc_id IS NULL OR doc_id >= 99").collect()
    assert {(r["doc_id"], r["lang"]) for r in got} == {(None, "aa"), (99, "bb"), (100, "aa")}
    assert len(got) == 3 and mixed in {r["text"] for r in got}


@pytest.mark.parametrize(
    "text, found",
    [
        ("mail ann@mail.example.org now", ["ann@mail.example.org"]),
        ("ann (at) mail [dot] example.org now", ["ann (at) mail [dot] example.org"]),
        ("ask jаne@example.com", ["jаne@example.com", "ne@example.com"]),  # a Cyrillic letter
        ("ring plus four nine one seven six five five five zero one two", ["plus four nine one seven six five five five zero one two"]),
        ("host 10.0.0.255 or 10.0.0.256", ["10.0.0.255"]),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
        ("look at the dot on one or two maps", []),
        ("look at the dot in the middle, or ask us at example.com", []),
        ("host 192 dot 168 dot 1 dot 10 is up", ["192 dot 168 dot 1 dot 10"]),
        ("host one nine two dot one six eight dot one dot one", ["one nine two dot one six eight dot one dot one"]),
        ("write anna at firma dot it today", ["anna at firma dot it"]),
        ("write anna at mail dot firma dot ca today", ["anna at mail dot firma dot ca"]),
        ("write anna at example.com today", ["anna at example.com"]),
        ("ring plus four nine 176 5555 five 012 now", ["plus four nine 176 5555 five 012"]),
    ],
)
def test_personal_data_lies_where_it_is_reported(text, found):
    # Invented addresses and numbers.
    spans = personal_data.find_all(text)[1]
    assert [text[a:b] for kind in personal_data.KINDS for a, b in spans[kind]] == found


def test_sample_likeness_estimates_weighted_jaccard(texts):
    gammas = weighted_samples.draw_gammas(samples=512)
    a, b = "x x x y z w", "x x y y z v"
    one, two = weighted_samples.sample(pa.array([a, b]), gammas)
    assert weighted_samples.likeness(one, two) == pytest.approx(4 / 8, abs=0.08)


def test_long_texts_without_a_common_word_are_unlike():
    one, two = (" ".join(f"{name}{i}" for i in range(50_000)) for name in "ab")
    half = " ".join([*one.split()[:25_000], *two.split()[:25_000]])
    found = weighted_samples.sample(pa.array([one, two, half]), weighted_samples.draw_gammas(samples=512))
    assert weighted_samples.likeness(found[0], found[1]) < 0.02
    assert weighted_samples.likeness(found[0], found[2]) == pytest.approx(1 / 3, abs=0.08)


def test_neighbours_follow_in_descending_order(docs, texts):
    got = rows(weighted_samples.compare_with_edits(docs))
    assert set(got) == set(texts) and all(got[i]["n_chars"] == len(texts[i]) for i in texts)
    assert got[max(texts)]["near_next"] == weighted_samples.likeness(
        *weighted_samples.sample(pa.array([texts[max(texts)], texts[max(texts) - 3]]), weighted_samples.draw_gammas())
    )


def test_raked_weights_meet_all_targets(docs):
    got = mixing.mix(docs, power=1.0).collect()
    assert len(got) == docs.count() and all(r["sampled"] and abs(r["weight"] - 1) < 1e-6 for r in got)


def test_mixed_rows_meet_the_targets(spark):
    # Made-up texts of one length: nine tenths from one source, without ids.
    data = [(None, f"text {i:06}", "en", "small" if i % 10 == 0 else "large", 11) for i in range(20000)]
    table = spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long")
    got = Counter(r["source"] for r in corpus_pipeline.mixed_sources(spark, table, "").select("source").collect())
    assert got["small"] / got.total() == pytest.approx(0.1**0.8 / (0.1**0.8 + 0.9**0.8), abs=0.01)
    assert got.total() == pytest.approx(20000, rel=0.02)


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


@needs_tokenizers
def test_spliced_counts_equal_whole_counts(texts):
    model = token_counts.read_tokenizer("piece_bpe_32k.model")
    odd = [*texts.values(), "é" * 90 + "  ▁ a\tb " * 20]
    whole = token_counts.ChunkedCounter(model).count(odd)
    assert token_counts.ChunkedCounter(model, 40, 3).count(odd) == whole


@needs_tokenizers
def test_word_ids_equal_the_tokenizers_ids(texts):
    from tokenizers import Tokenizer

    definition = token_counts.read_tokenizer("word_bpe_49k.json")
    odd = [*texts.values(), "Don't 'still' I'm 3½ ª", "<|endoftext|>x a\x00b", "İ ﬁ 漢字 á", "a\xa0b\x85c"]
    starts, ids = word_bpe.WordEncoder(definition).encode_rows(split_words(pa.array(odd)))
    tokenizer = Tokenizer.from_buffer(definition)
    for row, text in enumerate(odd):
        assert ids[starts[row] : starts[row + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizers
def test_packed_sequences_hold_all_tokens(docs, texts):
    from tokenizers import Tokenizer

    definition = token_counts.read_tokenizer("word_bpe_49k.json")
    tokenizer, held, used = Tokenizer.from_buffer(definition), {}, Counter()
    for r in sorted(packing.pack_documents(docs, definition, 64).collect(), key=lambda r: r["start"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == len(held.setdefault(r["doc_id"], []))
        held[r["doc_id"]] += ids
        used.update((r["sequence_id"], r["offset"] + k) for k in range(len(ids)))
    assert held == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert max(used.values()) == 1 and max(place for _, place in used) < 64


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    profiles = language.learn_profiles(none)
    for result in (
        lines.drop_repeated_lines(none),
        passages.remove_repeated_passages(none),
        simhash.near_duplicates(none),
        perplexity.judge_quality(none),
        language.predict_language(none, profiles),
        personal_data.find_personal_data(none),
        weighted_samples.compare_with_edits(none),
        mixing.mix(none),
    ):
        assert result.count() == 0


def test_plain_identifiers_with_many_zeros_and_long_runs_of_digit_words():
    zeros = "0" * 5000
    assert personal_data.find_all(f"x {zeros}7.1.1.1 y")[0]["ip"] == [(2, 5009)]
    text = "one " * 50_000 + "dot two dot three dot four"
    assert personal_data.find_all(text)[1]["ip"] == []  # the first number is too large
    spoken = "host one nine two dot one six eight dot 1 dot one."
    assert personal_data.find_all(spoken)[1]["ip"] == [(5, 49)]


@needs_tokenizers
def test_texts_without_spaces_are_spliced():
    rng = random.Random(5)
    text = "".join(chr(rng.choice([rng.randrange(0x4E00, 0x6000), rng.randrange(0x4E00, 0x4E40)])) for _ in range(9000))
    model = token_counts.read_tokenizer("piece_bpe_32k.model")
    for odd in (text, "a" * 5000, text[:50] + "▁ x" * 900):
        assert token_counts.ChunkedCounter(model, 1000, 30).count([odd]) == token_counts.ChunkedCounter(model).count([odd])


def test_language_scores_take_little_more_room_than_the_words():
    letters = pa.array([f"{'abcdefgh'[i % 8]}{i:x}word" for i in range(200_000)])
    _, grams = word_grams(letters, 4)
    known = np.unique(grams)
    log_p = np.log(np.random.default_rng(0).uniform(0.1, 1, (len(known), 4))).astype(np.float32)
    profiles = language.Profiles(list("abcd"), 4, known, log_p, np.full(4, -9.0))
    words = Words(np.array([0, len(letters)]), np.arange(len(letters)), letters)
    tracemalloc.start()
    best, _ = language.identify(words, profiles)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert best[0] >= 0
    assert peak < 60e6


def test_memory_of_each_batch_is_given_back(monkeypatch):
    given_back = []

    class Pool:
        def release_unused(self):
            given_back.append(len(seen))

    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    seen = []
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10] * 6})
    for part in bounded_batches(iter([batch]), max_bytes=20):
        seen.append(part.num_rows)
    assert seen == [2, 2, 2]
    assert given_back == [1, 2, 3]
