"""Operators that judge, tokenize or compare whole texts, against plain Python and planted cases."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

import corpus_pipeline
from ratelake.llm import byte_bpe, language_id, license_scan, mixing, quality_classifier, quality_rules, simhash
from ratelake.llm.components import connected_components
from ratelake.llm.queries import vocabulary

DOCUMENTS = "doc_id long, text string, lang string, source string"
#: Invented words; no real language or text.
WORDS = {"en": "the and ing tion was her that with", "de": "und der sch ung keit nicht ein zu", "fr": "les eau que eux ment pour dans elle"}


def text_of(lang, count, seed):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(WORDS[lang].split()) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, text_of(lang, 80, i), lang, f"s{i % 2}") for i in range(120) for lang in [list(WORDS)[i % 3]]]
    return table(spark, rows)


def test_language_of_unseen_texts(spark, corpus):
    model = language_id.train(corpus)
    new = [(i, text_of(lang, 30, 1000 + i), lang, None) for i, lang in enumerate(WORDS)]
    odd = [(10, None, None, None), (11, "", "en", None), (12, "12 %% 3", "en", None), (13, "the " * 200_000, "en", None)]
    found = {r.doc_id: r.language for r in language_id.predict(table(spark, new + odd), model).collect()}
    assert [found[i].lang for i in range(3)] == list(WORDS)
    assert [found[i].lang for i in (10, 11, 12)] == ["und"] * 3
    assert found[13].lang == "en" and 0 < found[13].score <= 1


def test_texts_in_no_language_of_the_corpus_are_left_out(spark, corpus):
    # made up for the test: syllables of other languages, another script and random signs
    strange = ["che gli zione per ello sono", "het een ij aan oor lijk", "при ова ние что ться", "q7 x# zv 0k jw% pf"]
    rng = random.Random(5)
    rows = [(1000 + i, " ".join("".join(rng.choices(s.split(), k=2)) for _ in range(120)), None, "s0")
            for i, s in enumerate(strange)]
    mixed = corpus.union(table(spark, rows + [(2000, text_of("fr", 120, 2000), None, "s0")]))
    kept = {r.doc_id for r in corpus_pipeline.language_stage(spark, mixed, "").collect()}
    assert kept == {*range(120), 2000}


def test_no_labelled_language_leaves_all_undetermined(spark):
    docs = table(spark, [(1, "some text", None, None)])
    assert language_id.predict(docs, language_id.train(docs)).first().language.lang == "und"


def test_quality_classifier_tells_noise_from_prose(spark, corpus):
    rows = [(i, text_of("en", 60, i) if i % 2 else " | ".join(text_of("en", 60, i).split()), None, None) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None), (999, 0)], "doc_id long, quality int")
    model = quality_classifier.train(table(spark, rows), labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score(table(spark, rows + [(500, None, None, None)]), model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80))
    assert 0 <= scores[500] <= 1
    none = quality_classifier.train(table(spark, []), labels)
    assert quality_classifier.score(table(spark, rows[:1]), none).first().score == 0.5


def test_figures_by_hand():
    text = "A b  c\nA b c\n\nx # b\u00a0c\nA b c"
    # words: A b c A b c x # b\u00a0c A b c; the window "A b c" occurs three times
    assert dict(zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"),
                    quality_rules.figures(text))) == {
        "n_words": 12, "word_chars": 14, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 9, "n_upper": 3}
    assert quality_rules.figures("a a a a a")[4] == 5
    assert quality_rules.figures("") == (0,) * 6


def test_rules_keep_prose_and_reject_noise(spark, corpus):
    noise = table(spark, [(900, text_of("en", 80, 1).upper(), "en", "s0"), (901, text_of("en", 80, 2).replace(" ", "### "), "en", "s0"),
                          (902, "short", "en", None), (903, None, None, None)])
    verdict = {r.doc_id: r.quality for r in quality_rules.judge(corpus.union(noise)).collect()}
    assert all(verdict[i].kept for i in range(120))
    assert not any(verdict[i].kept for i in range(900, 904))
    assert not verdict[900].base_failed and verdict[902].base_failed
    clash = corpus.withColumnRenamed("doc_id", "quality")
    assert quality_rules.keep_good(clash).columns == clash.columns


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    return group


def test_near_duplicates_match_brute_force(spark):
    base = text_of("en", 400, 7).split()
    rows = [(i, " ".join(base[:k] + ["changed"] + base[k + 1:]), None, None) for i, k in enumerate(range(5, 395, 13))]
    rows += [(100 + i, text_of("de", 50, i), None, None) for i in range(20)]
    rows += [(200, None, None, None), (201, " \n", None, None), (202, "One TWO", None, None), (203, "one  two", None, None)]
    found = {r.doc_id: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component for i, r in found.items()} == smallest_reachable(prints, 3)
    kept = {r.doc_id for r in simhash.keep_one_of_each(table(spark, rows)).collect()}
    assert kept == set(smallest_reachable(prints, 3).values())


@pytest.mark.parametrize("count", [100, 10**9, 10**12])
def test_masks_cover_every_pair_within_the_distance(count):
    rng, ones = random.Random(count), 0.5
    joint = [[ones * count if i == j else ones**2 * count for j in range(64)] for i in range(64)]
    masks = simhash.plan_masks(np.array(joint), count)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("distance", [2, 3])
def test_crowded_groups_are_split_without_losing_links(spark, distance):
    rng = random.Random(3)
    values = list({(0xABCD << 48) | rng.getrandbits(16) for _ in range(600)})
    classes = spark.createDataFrame([(v - 2**64, i) for i, v in enumerate(values)], "fingerprint long, id long")
    masks = [0xFFFF << s for s in range(0, 64, 16)]
    links = simhash.near_links(classes, masks, distance, largest_group=10)  # takes several splits
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = smallest_reachable(dict(enumerate(values)), distance)
    assert {i: found.get(i, i) for i in want} == want


PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_match_a_regex_tokenizer_and_decode_again(spark):
    ranks = vocabulary()
    by_regex = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks.ranks, special_tokens={})
    rng = random.Random(1)
    # random signs that exercise contractions, spaces and scripts
    texts = ["".join(rng.choice("ab'slretvmd  \n\t'1é½\u00a0\u3000\0!?漢😀\x1c\x85") for _ in range(rng.randrange(50))) for _ in range(800)]
    texts += [None, "", "<|endoftext|>", "x" * 50_000, " " * 3_000 + "end"]
    docs = table(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    encoded = byte_bpe.encode(docs, ranks, decoded="first")
    for row in byte_bpe.decode(encoded, ranks, output="again").collect():
        text = texts[row.doc_id] or ""
        assert row.tokens.ids == by_regex.encode_ordinary(text)
        assert bytes(row.first) == bytes(row.again) == text.encode()


def test_licences_by_line_and_by_near_wording(spark):
    rows = [(1, "Prose.\nReleased under the MIT License.\nMore prose", None, None), (2, "prose about a licence", None, None),
            (3, None, None, None), (4, "this work is licensed under the gnu general public license version 3", None, None)]
    found = {r.doc_id: [(x.license, round(x.similarity, 2)) for x in r.licenses]
             for r in license_scan.find_licenses(table(spark, rows)).collect()}
    assert found == {1: [("MIT", 1.0)], 2: [], 3: [], 4: [("GPL-3.0", 1.0)]}


def test_licences_inside_longer_lines(spark):
    prose = text_of("en", 300, 1)
    texts = ["Copyright 2020 Example Corp. Licensed under the MIT License.",
             f"{prose} Licensed under CC BY-NC 4.0. {prose}",
             f"{prose} This work is licensed under the GNU General\nPublic License, version 3. {prose}",
             f"{prose} released under the MIT License, texts licensed under CC BY 4.0 {prose}",
             f"{prose} under the licence of the work {prose}",
             "Released under the MIT License.\n" + "Released under the MIT License. " * 3_000]
    found = {r.doc_id: [(x.license, x.similarity, x.passages) for x in r.licenses] for r in license_scan.find_licenses(
        table(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    assert found == {0: [("MIT", 1.0, 1)], 1: [("CC-BY-NC-4.0", 1.0, 1)], 2: [("GPL-3.0", 1.0, 1)],
                     3: [("CC-BY-4.0", 1.0, 1), ("MIT", 1.0, 1)], 4: [], 5: [("MIT", 1.0, 3)]}


def test_reserved_rights_are_reported(spark):
    rows = [(1, "Prose.\nAll rights reserved.\nMore prose", None, None), (2, "(c) Example Corp, all rights reserved; more prose", None, None),
            (3, "all the rights that they reserved", None, None)]
    found = {r.doc_id: [x.license for x in r.licenses] for r in license_scan.find_licenses(table(spark, rows)).collect()}
    assert found == {1: ["LicenseRef-All-Rights-Reserved"], 2: ["LicenseRef-All-Rights-Reserved"], 3: []}


def test_mix_meets_targets_and_repeats_whole_texts(spark):
    rows = [(i, text_of("en", 5 + i % 40, i), None, [None, "a", "b", "c"][i % 4] if i < 90 else "b") for i in range(200)]
    rows += [(300, None, None, "a"), (301, "", None, "empty")]
    docs = table(spark, rows)
    plan = mixing.plan_mix(docs).select("doc_id", "source", "mix.*").collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = dict(zip(["a", "b", "c", "empty", None], [0.0] * 5))
    weights = dict(zip(targets, [5, 2, 1, 5, 2]))
    open_, left = set(targets), float(sum(sizes.values()))
    while open_:  # fill sources one cap at a time
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * share >= 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] if s in full else weights[s] * share for s in full or open_}
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    taken = Counter()
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    longest = max(len((text or "").split()) for _, text, *_ in rows)
    assert all(abs(taken[s] - targets[s]) <= longest / 2 for s in targets)
    copies, texts = Counter(), {i: text for i, text, *_ in rows}
    for r in mixing.curriculum(docs).collect():
        assert r.text == texts[r.doc_id]  # always whole
        copies[r.doc_id] += 1
    assert copies == Counter({r.doc_id: r.taken // r.size for r in plan if r.taken})


@pytest.mark.parametrize("text, license", [
    ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.", "CC-BY-NC-ND-4.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Notice: this work is licensed under the GNU Affero General Public License, version 3, as of 2021.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 7.", None),
    ("Not licensed under the MIT License.", None), ("It is not Licensed under the MIT License.", None)])
def test_similar_licences_are_told_apart(text, license):
    found = license_scan.Scanner(license_scan.TEMPLATES, 0.8).scan(text)
    assert [x["license"] for x in found] == ([license] if license else [])


def test_scores_hang_on_the_text_alone(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, quality int")
    voting, languages = quality_classifier.train(corpus, labels), language_id.train(corpus)
    found = set()
    for neighbours in (["the"], ["und der sch", "x" * 90], ["", "abc def"]):
        rows = [(1, "q", None, None)] + [(2, t, None, None) for t in neighbours] + [(1, "q", None, None)]
        docs = language_id.predict(quality_classifier.score(table(spark, rows).coalesce(1), voting), languages)
        found |= {(r.score, tuple(r.language)) for r in docs.where("doc_id = 1").collect()}
    assert len(found) == 1


def test_character_classes_are_the_tokenizers():
    by_regex = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    classes = byte_bpe.character_classes()
    for kind, probe in ((byte_bpe.LETTER, "a"), (byte_bpe.NUMBER, "1"), (byte_bpe.OTHER, "!"), (byte_bpe.SPACE, " ")):
        assert classes[ord(probe)] == kind
    for newer in "\ua7cb\ua7da":  # letters that older character tables lack
        text = f"{newer}'s {newer}1"
        assert by_regex.encode_ordinary(text) == list(text.encode()) and classes[ord(newer)] == byte_bpe.LETTER


def test_one_more_document_hardly_moves_the_limits(spark, corpus):
    base = [(1000 + i, text_of("en", 80 + i % 7, 2000 + i), "en", "rare") for i in range(50)]
    found = [quality_rules.fences(corpus.union(table(spark, base[:n]))).where("g_source = 'rare'").first().limits for n in (49, 50)]
    assert found[0].word_length.high == pytest.approx(found[1].word_length.high, rel=0.02)
