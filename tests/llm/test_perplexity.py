"""Perplexities and measures against a language model of plain dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from patent_tables.llm import perplexity

ORDER = 4


def plain_model(texts, order=ORDER):
    """Probability of a byte after a context, with modified Kneser-Ney discounts, interpolated down to 1/256."""
    counts = {order: Counter()}
    for text in texts:
        for word in re.findall(rb"[^\x20\x09-\x0D]+", text):
            padded = b" " * (order - 1) + word + b" "
            counts[order].update(padded[i : i + order] for i in range(len(padded) - order + 1))
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    discounts, contexts = {}, {}
    for size, grams in counts.items():
        n = Counter(grams.values())
        y = n[1] / max(n[1] + 2 * n[2], 1)
        discounts[size] = [max(0.1, min(k - 0.1, k - (k + 1) * y * n[k + 1] / max(n[k], 1))) for k in (1, 2, 3)]
        contexts[size] = defaultdict(list)
        for gram, times in grams.items():
            contexts[size][gram[:-1]].append(times)

    def probability(gram):
        if not gram:
            return 1 / 256
        size, context = len(gram), contexts[len(gram)].get(gram[:-1])
        if context is None:
            return probability(gram[1:])
        less = lambda n: discounts[size][min(n, 3) - 1]
        times = counts[size].get(gram, 0)
        own = (times - less(times)) / sum(context) if times else 0
        return own + sum(map(less, context)) / sum(context) * probability(gram[1:])

    return probability


def made_up_texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioukstrné") for _ in range(rng.randrange(1, 8))) for _ in range(90)]
    lines = lambda: "\n".join(" ".join(rng.choices(words, k=7)) for _ in range(rng.randrange(1, 12)))
    texts = [lines() for _ in range(60)]
    return [*texts, texts[0], f"{texts[1]}\n{texts[1]}\n \n \n", "# a|b <c> $1 & %\n# a|b <c> $1 & %", "zzz qqq", "", None]


@pytest.mark.parametrize("common", [1 << 19, 200, 0])
def test_perplexity_equals_a_plain_model(spark, common):
    texts = made_up_texts()
    docs = spark.createDataFrame([(f"d{i}", t, "en") for i, t in enumerate(texts)], "doc_id string, text string, lang string")
    halves = dict(docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2))).collect())
    models = [plain_model([(t or "").encode() for i, t in enumerate(texts) if halves[f"d{i}"] == h]) for h in (0, 1)]
    got = {r.doc_id: r for r in perplexity.judge_quality(docs.repartition(3), order=ORDER, common=common).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, model = got[f"d{i}"], models[1 - halves[f"d{i}"]]
        logs = []
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()):
            padded = b" " * (ORDER - 1) + word + b" "
            logs += [math.log(max(model(padded[k : k + ORDER]), 1e-9)) for k in range(len(word) + 1)]
        if logs:
            assert row.perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)
        else:
            assert row.perplexity is None
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert row.n_dup_lines == sum(line in lines[:k] for k, line in enumerate(lines))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
