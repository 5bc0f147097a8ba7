"""Repeated passages and fill-in-middle examples, against plain Python."""

import hashlib
import random

import pytest

from ratelake.llm import fill_in_middle, repeats

DOCUMENTS = "doc_id long, text string, part string, key string"


def table(spark, rows):
    """Rows of id and text, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "p", None) for i, t in rows], DOCUMENTS)


def without_repeats(rows, length):
    """For each id: words, words removed and what is left, by a set of all earlier windows."""
    seen, found = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        found.setdefault(key, []).append((len(words), len(gone), kept))
    return {key: sorted(values) for key, values in found.items()}


@pytest.mark.parametrize("length, part_bytes, range_words", [(20, 8_000_000, 4_000_000), (20, 3_000, 500), (7, 3_000, 500)])
def test_repeats_match_brute_force(spark, length, part_bytes, range_words):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(300)]
    passages = [rng.choices(words, k=60) for _ in range(10)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):  # cut the passages anywhere, so that blocks don't line up
            begin = rng.randrange(50)
            text += rng.choice(passages)[begin:begin + rng.randrange(60)] + rng.choices(words, k=rng.randrange(9))
        rows.append((i * 7 % 211, rng.choice(" \n\t").join(text)))
    whole = [" ".join(p) for p in passages]
    rows += [(1000, None), (1001, ""), (1002, "a " * 500), (1003, "a " * 19), (1004, "A b " * 20), (5, whole[0]),
             (5, whole[1]), (5, whole[1]), (None, whole[2]), (None, whole[2]), (2000, " ".join(whole)), (-1, whole[3])]
    found = {}
    for r in repeats.repeated_passages(table(spark, rows), length=length, part_bytes=part_bytes, range_words=range_words).collect():
        found.setdefault(r.doc_id, []).append((r.n_words, sum(s.end - s.begin for s in r.repeats), r.kept))
    assert {key: sorted(values) for key, values in found.items()} == without_repeats(rows, length)


def test_repeats_of_no_texts(spark):
    assert repeats.repeated_passages(table(spark, [])).count() == 0


def test_spans_are_whole_repeats(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    rows = [(1, f"one {passage} two"), (2, f"three four {passage} five {passage}")]
    found = {r.doc_id: [tuple(s) for s in r.repeats] for r in repeats.repeated_passages(table(spark, rows)).collect()}
    assert found == {1: [], 2: [(2, 57), (58, 113)]}


def test_examples_by_hand_and_back(spark):
    texts = {i: "ab\né\U0001f600 xyz" * (i % 5) for i in range(200)}
    texts |= {300: "", 301: None, 302: "has <S> inside", 303: "<" * 40 + "S>", 304: "long " * 100_000}
    made = fill_in_middle.fill_in_middle(table(spark, texts.items()))
    forms = set()
    for r in made.select("doc_id", "part", "example", fill_in_middle.restored(made["example"]).alias("again")).collect():
        text = texts[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        first, second, change, order = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        if not text or "<S>" in text or change % 100 >= 90:
            form, want = "plain", text
        elif order % 100 < 20:
            form, want = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        else:
            form, want = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        forms.add(form)
        assert (r.example.form, r.example.text, r.example.units, r.again, r.part) == (form, want, len(text), text, "p")
        assert (r.example.begin, r.example.end) == ((None, None) if form == "plain" else (a, b))
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(table(spark, [])).count() == 0


def test_cuts_between_words(spark):
    form = fill_in_middle.Format(unit=r"\s*\S+\s*", changed_percent=100)
    made = fill_in_middle.fill_in_middle(table(spark, [(i, " one two\nthree  four ") for i in range(20)]), form=form)
    for r in made.collect():
        assert r.example.units == 4 and {r.example.begin, r.example.end} <= {0, 5, 9, 16, 21}


@pytest.mark.parametrize("markers", [("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("", "a", "b"), ("aa", "b", "c"), ("a", "xay", "b")])
def test_markers_that_could_be_misread(markers):
    with pytest.raises(ValueError):
        fill_in_middle.Format(*markers)
