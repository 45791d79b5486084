"""Phrases, hard negatives and token counts against plain versions of themselves, on rows made up for the tests."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hard_negatives, phrases, token_counts

RNG = np.random.default_rng(4)


def _phrases(docs, support, most, covered=80):
    """lang, rank, phrase, a, l, r, n, score by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = Counter()
        for p, a in known.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        rows = []
        for p, a in known.items():
            if 100 * inside[p] < covered * a or not inside[p]:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases_match_a_count_of_everything(spark):
    words = ["The", "the", "É", "red", "fox", "fox,", "ran\tout", "of.", " ", "x\x1fy", "so\r\nhe", "  ", "New York"]
    docs = [(" ".join(RNG.choice(words, RNG.integers(0, 60))), str(lang)) for lang in RNG.choice(["en", "de"], 150)]
    docs += [(None, "en"), ("", None), ("the red fox " * 500, None), ("?!", "fr")] + [("one more same line here", "en")] * 40
    table = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, phrase string").repartition(5)
    found = phrases.collocations(phrases.frequent(table, support=12, shards=5), most=40)
    assert sorted(map(tuple, found.collect())) == _phrases(docs, 12, 40)
    assert phrases.collocations(phrases.frequent(table.limit(0))).count() == 0


def _negatives(rows, anchors):
    whole = {i: (label, np.floor(256 * np.array(v, float))) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in (i for i in whole if i in anchors):
        score = {i: int(v @ whole[a][1]) for i, (_, v) in whole.items()}
        best = sorted((i for i in whole if i != a and whole[i][0] == whole[a][0]), key=lambda i: (-score[i], i))[:5]
        for p in best:
            near = [i for i in whole if whole[i][0] != whole[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i])
                    for rank, i in enumerate(sorted(near, key=lambda i: (-score[i], i))[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 0.3, 2.0])
def test_hard_negatives_match_scores_of_all_pairs(spark, spread):
    centres = RNG.normal(size=(4, 6))
    rows = [(i, int(RNG.integers(3)), (centres[i % 4] + spread * RNG.normal(size=6)).round(2).tolist()) for i in range(400)]
    rows += [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [1.0, None] * 3), (403, 1, [float("nan")] * 6),
             (404, 2, [float("inf")] * 6), (405, 0, [0.0] * 6), (406, 1, rows[20][2]), (407, 0, rows[20][2]), (410, 7, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + rows[:50]],
                                  "vec_id long, label int, embedding array<double>, score string").repartition(3)
    found = hard_negatives.mined(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _negatives(rows, set(range(0, 420, 10)))
    assert hard_negatives.mined(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_spare_most_scores_of_close_anchors():
    vectors = np.floor(256 * (1 + 0.01 * RNG.normal(size=(50, 8))))
    tree = hard_negatives.spanning_tree(np.arange(50), np.zeros(50), vectors)
    assert (tree.parents < 0).sum() == 1 and (tree.parents < np.arange(50)).all()
    for at, parent in enumerate(tree.parents.tolist()):
        if parent >= 0:
            assert np.isclose(tree.edges[at], np.linalg.norm(tree.vectors[at] - tree.vectors[parent]))


def test_token_counts_are_those_of_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    letters = list(" ▁ab\n\t.,\x00<s>é́ﬁ１") + ["the", "  ", "</s>", "<0x0A>", "\U0001f600"]
    texts = ["".join(RNG.choice(letters, RNG.integers(0, 15))) for _ in range(3000)] + [None, "", " ", "a " * 5000, "b" * 20000]
    rows = spark.createDataFrame([(i % 2000, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [(i % 2000, len((t or "").encode()), n := len(model.encode(t or "")), n > 4096) for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts.counted(rows, path).collect())) == sorted(expected)
    assert token_counts.counted(rows.limit(0), path).count() == 0
