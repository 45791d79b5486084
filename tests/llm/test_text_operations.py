"""Text-preparation operations against brute force, round trips and made-up odd rows."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (bpe, decontaminate, licences, near_duplicates, preferences, privacy, quality, sharding,
                          token_store, toxicity)

#: Made up for these tests: nulls, blanks, repeats, loose spaces, long runs, personal data of nobody.
TEXTS = [None, "", " \n\t", "one", "a  b \n c", "the cat sat on the mat and ran away from the big dog today ok " * 3,
         "Mail ann@mail.test or 10.0.0.1, 256.1.1.1, +49 (30) 1234567, 4111 1111 1111 1111.", "x" * 5000,
         "Released under the MIT License. É中\U0001f600", "Released under the MIT License. É中\U0001f600"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, None, 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").cache()


def test_quality_counts_match_brute_force(docs):
    def expected(text):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        lines = [x for x in lines if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}))

    rows = quality.judged(quality.measured(docs)).collect()
    assert {r.doc_id: tuple(r.counts)[:5] for r in rows} == {i: expected(t) for i, t in enumerate(TEXTS)}
    assert not any(r.kept for r in rows if r.counts.n_words < 20)


def test_ids_decode_to_the_text_and_match_the_public_encoder(spark, docs):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = {r.doc_id: r for r in bpe.encoded(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array(known.encode_ordinary(text or ""), "<u4")
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_personal_data_is_masked_and_terms_beside_it_go(spark, docs):
    masked = {r.doc_id: r.text for r in privacy.sanitised(docs).collect()}
    assert masked[6] == "Mail [EMAIL] or [IP], 256.1.1.1, [PHONE], [CARD]."
    assert all(masked[i] == t for i, t in enumerate(TEXTS) if i != 6)
    # Made up: a name that stands beside one address in five different surroundings.
    rows = [(i, f"{w} by Zelda Quint zq@home.test about {w}") for i, w in enumerate(["tea", "rice", "milk", "salt", "corn"])]
    rows += [(10 + i, f"words stand by {c}@w.test here") for i, c in enumerate("abcdefghijklmnopqrst")]
    kept = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Quint" not in kept[0] and "Zelda" not in kept[0] and kept[10] == "words stand by [EMAIL] here"


def test_disclosing_terms_go_everywhere_in_texts_that_hold_the_find(spark):
    # Made up: a name with a two-letter part, far from its address and in another sentence.
    rows = [(i, f"Bo Quint is known for {w} and sends long letters by mail from zq@home.test today. Ask Quint or bo.")
            for i, w in enumerate(["tea", "rice", "milk", "salt", "corn"])]
    rows += [(10 + i, f"It is known for long letters and sends mail by and from today at x{i}@w.test. Ask or wait.") for i in range(40)]
    kept = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[0] == "  is known for tea and sends long letters by mail from [EMAIL] today. Ask  or ."
    assert kept[10] == "It is known for long letters and sends mail by and from today at [EMAIL]. Ask or wait."


def test_words_common_in_the_corpus_stay_beside_a_find(spark):
    # Made up: "harbour" stands beside one address only, but in many other texts too.
    rows = [(i, f"{w} harbour zq@home.test") for i, w in enumerate(["tea", "rice", "milk", "salt", "corn"])]
    rows += [(10 + i, f"{c}{c} ship@{c}.test") for i, c in enumerate("abcdefghij")] + [(50 + i, "The harbour was calm.") for i in range(200)]
    kept = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[0] == "tea harbour [EMAIL]"


def test_licences_are_named_and_quoted(docs):
    row = {r.doc_id: r for r in licences.scanned(docs).collect()}[8]
    assert [tuple(p) for p in row.phrases] == [(3, "mit")] and max(s.share for s in row.spans) == 1.0


def _licence_labels(text, least_share=0.8):
    notices = licences.read_notices()
    automaton, labels = licences.Automaton(notices, licences.PHRASES), [label for label, _ in notices]
    _, spans = licences.scan(licences.licence_words(text), automaton, 3, 0.2)
    return {labels[s.template] for s in licences.standing(spans, labels)
            if len(s.covered) >= least_share * len(automaton.templates[s.template][1])}


def test_whole_and_edited_notices_get_their_own_label_only():
    for label, text in licences.read_notices():
        assert _licence_labels(f"so it was. {text} and then it went on") == {label}, text
        words = text.split()
        if len(words) >= 60:  # every 25th word edited
            assert _licence_labels(" ".join("edited" if i % 25 == 12 else w for i, w in enumerate(words))) == {label}, text
    assert _licence_labels("This program is free to watch under the terms of the cinema.") == set()


def test_a_notice_with_sentences_put_in_is_still_whole():
    notice = [f"word{i}" for i in range(60)]
    header = "page seven of the handbook which you can read as printed".split()
    automaton = licences.Automaton([("own", " ".join(notice))], {})
    for stray in ([], notice[50:53]):
        _, spans = licences.scan([w.encode() for w in [*notice[:30], *header, *stray, *header, *notice[30:]]], automaton, 3, 0.2)
        assert max(len(s.covered) for s in spans) == 60


def test_preferences_share_their_prefix_once(spark):
    # Made-up chat turns.
    turns = [(1, side, i, role, text) for side, last in (("chosen", "Yes."), ("rejected", "No."))
             for i, (role, text) in enumerate([("user", "Hi"), ("assistant", last)])] + [(2, "chosen", 0, "user", None)]
    rows = {r.pair_id: r for r in preferences.formatted(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert rows[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(s) for s in rows[1].rejected] == [("<|assistant|>\n", False), ("No.<|end|>\n", True)]
    assert rows[2].n_shared == 0 and rows[2].rejected == []


@pytest.mark.parametrize("n", [1, 2, 7, 101])
def test_permutation_is_complete(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, key=5)).collect()]
    assert sorted(places) == list(range(n))


def test_reparameterised_questions_are_found_and_mixed_ones_are_not(spark):
    # Made-up questions: the second copy swaps names between slots and asks something else.
    ask = "{0} has {1} apples and gives {2} {3} apples so how many apples does {4} have left now"
    items = spark.createDataFrame([(1, ask.format("Anna", 12, "Tom", 5, "Anna")), (2, None)], "item_id long, text string")
    texts = [(10, "so " + ask.format("Maria", 40, "Jim", 7, "Maria")), (11, ask.format("Maria", 40, "Jim", 7, "Jim")), (12, None)]
    found = decontaminate.leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert [(r.doc_id, r.item_id, r.verbatim) for r in found] == [(10, 1, False)]


def _leaking(spark, question, *texts):
    rows = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                               spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    return {r.doc_id: (r.n_matched, r.verbatim) for r in rows}


def test_questions_in_other_letter_case_are_found(spark):
    question = "Der Bäcker in der Straße nach Österreich verkauft jeden Morgen 12 Brote an Anna und Tom"
    assert _leaking(spark, question, question.upper(), question.lower(), question) == dict.fromkeys(range(3), (9, True))


def test_one_changed_slot_costs_only_its_own_windows(spark):
    question = "The cat sat on a mat by the door all day long. The dog ran off to find a bone in our garden"
    assert _leaking(spark, question, question.replace("The dog", "Her dog")) == {0: (8, True)}
    ask = "Kim packs {} apples and some very ripe plums in one of the old baskets then she adds {} pears for her aunt"
    assert _leaking(spark, ask.format(2, 2), ask.format(3, 4), ask.format(2, 4)) == {0: (8, True), 1: (11, True)}


def test_a_long_verbatim_run_is_a_leak_of_any_question(spark):
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    texts = [" ".join(["so", *words[100:100 + n], "then"]) for n in (12, 13, 20)]
    assert _leaking(spark, " ".join(words), *texts) == {1: (6, True), 2: (13, True)}


def test_stored_ids_read_back(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.WORD_FILE)
    token_store.write(docs, f"{scratch}/ids", path, end_id=1)
    rows, at, known = {r.doc_id: r for r in token_store.checksums(spark, f"{scratch}/ids").collect()}, 0, Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(rows[i])[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_plain_words_skip_the_regular_expressions():
    """Words of letters and marks go straight to the model; all ids are the library's for the whole text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_store.WORD_FILE), encoding="utf-8") as source:
        words = token_store.WordTokenizer(source.read())
    whole, encode_whole = [], words._encode_whole
    words._encode_whole = lambda texts: whole.extend(texts) or encode_whole(texts)
    # Made up for this test: capitals, accents, marks, contractions, special strings and combining characters.
    text = "The boats' DECKS,, \u00c9t\u00e9!? it's a<b x1 <|endoftext|>, end|> cine\u0301ma H\u0331 =\u0338 \u00aa\u00b5 \u0130 na\u00efve\u2014, 'll."
    ids = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert words.encode([text]) == [np.array(ids, "<u4").tobytes()]
    assert not {"The", "boats'", "DECKS,,", "\u00c9t\u00e9!?", "end|>"} & set(whole) and {"it's", "<|endoftext|>,"} <= set(whole)


def test_near_duplicates_match_brute_force(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), " ".join(words), " ".join([*words[:38], "x"]), " ".join(words[20:]), None, "", "w1", "W1"]
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, s in enumerate(sets):
            for b, t in enumerate(sets):
                if s and t and 100 * len(s & t) >= 80 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_rows_that_share_an_id_are_removed_one_by_one(spark, scratch):
    one, two, asked = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    docs = spark.createDataFrame([(5, one), (1, one), (1, two), (2, two), (2, asked), (3, asked[:50]), (4, two), (4, two)],
                                 "doc_id long, text string")
    left = corpus_pipeline.distinct_documents(spark, docs, scratch)
    assert sorted(map(tuple, left.collect())) == [(1, one), (1, two), (2, asked), (3, asked[:50])]
    spark.createDataFrame([(1, two)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, corpus_pipeline.unleaked_documents(spark, left, scratch).collect())) == [
        (1, one), (2, asked), (3, asked[:50])]


def test_label_chain_on_held_out_rows():
    # Made-up texts in which one word decides.
    rng = np.random.default_rng(1)
    labels = (np.arange(600) % 5 == 0).astype(float)
    texts = [" ".join([*rng.choice(list("abcdefgh"), 6), "vile" if y else "kind"]) for y in labels]
    settings = toxicity.Settings()
    found = [toxicity.features(t, settings.features) for t in texts]
    model = toxicity.fit(found[:400], np.zeros((400, 0)), labels[:400], settings)
    p = model.probability(np.concatenate(found[400:]), np.array([len(f) for f in found[400:]]), np.zeros((200, 0)))
    assert ((p >= 0.5) == (labels[400:] > 0)).all()


def test_label_chain_over_tables(spark):
    # Made-up texts: one word makes junk, and of junk another one makes the text toxic.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        junk, toxic = i % 3 == 0, i % 6 == 0
        rows.append((i, " ".join([*rng.choice(list("abcdefgh"), 6), "spam" if junk else "fine", "vile" if toxic else "kind"]),
                     int(junk), int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, j, t if i % 50 else None) for i, _, j, t in rows if i < 600] + [(5000, 1, 1), (None, 1, 0)],
                                   "doc_id long, junk int, toxic int")
    models = toxicity.fitted(docs, labels, ["junk", "toxic"])
    found = {r.doc_id: (r.p_junk >= 0.5, r.p_toxic >= 0.5) for r in toxicity.scored(docs, models, ["junk", "toxic"]).collect()}
    assert all(found[i] == (bool(j), bool(t)) for i, _, j, t in rows) and len(found) == 901
    assert toxicity.fitted(docs, labels.limit(0), ["junk", "toxic"]) == []
    assert {r.p_toxic for r in toxicity.scored(docs, [], ["toxic"]).collect()} == {None}


def test_large_groups_of_near_copies_match_exact_links(spark):
    rng = np.random.default_rng(3)
    texts = []
    for group in range(3):  # copies with up to a fifth of their words changed, so that many pairs just miss the threshold
        words = np.array([f"g{group}w{i}" for i in range(120)], dtype=object)
        for _ in range(150):
            copy = words.copy()
            changed = rng.integers(0, 120, rng.integers(0, 14))
            copy[changed] = [f"x{n}" for n in rng.integers(0, 10**9, len(changed))]
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a, s in enumerate(sets):
        for b in range(a):
            if 100 * len(s & sets[b]) >= 80 * len(s | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.grouped(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=2).collect()
    assert len(set(group)) > 5
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert privacy.sanitised(none).count() == 0
    assert near_duplicates.grouped(none).count() == 0
    assert quality.judged(quality.measured(none)).count() == 0
