"""Find licence notices in texts.

Lines, paragraphs, whole texts and runs of words inside them are reduced to their words and compared
with templates by the Dice coefficient of their word pairs.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.llm.batches import text_runs
from ratelake.llm.license_templates import TEMPLATES

_WORD = re.compile(r"[^\W_]+")
#: Words that tell similar notices apart, besides version numbers.
_TELLING = frozenset("sa sharealike nd noderivatives noderivs nc noncommercial lesser library affero clause".split())
_DENYING = frozenset("not never no nor neither isn aren without".split())


def words_of(text: str) -> list[str]:
    """The words in lower case, without punctuation."""
    return _WORD.findall(text.lower())


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    """Different pairs of neighbouring words."""
    words = words_of(text)
    return frozenset(zip(words, words[1:]))


def telling_words(words: list[str]) -> frozenset[str]:
    """Numbers and other words that must agree, however similar a passage is to a notice."""
    return frozenset(w for w in words if w.isdigit() or w in _TELLING or w in _DENYING)


class Scanner:
    """Compares passages with templates, but only with those that could reach the least similarity.

    For sets of a and b pairs, Dice can't exceed 2 min(a, b) / (a + b); that bounds b for a given a.
    """

    def __init__(self, templates: dict[str, list[str]], least: float):
        self.least = least
        self.templates = [(name, word_pairs(text)) for name, texts in templates.items() for text in texts]
        self.telling = [telling_words(words_of(text)) for texts in templates.values() for text in texts]
        self.by_pair: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (_, pairs) in enumerate(self.templates):
            for pair in pairs:
                self.by_pair[pair].append(number)
        self.shortest = min(len(p) for _, p in self.templates) * least / (2 - least)
        self.longest = max(len(p) for _, p in self.templates) * (2 - least) / least
        # for runs: the fewest pairs to share with each template, and the most pairs that a run can have
        lengths = [len(words_of(text)) - 1 for texts in templates.values() for text in texts]
        self.bounds = [(math.ceil(len(pairs) * least / (2 - least) - 1e-9), int(length * (2 - least) / least + 1e-9))
                       for (_, pairs), length in zip(self.templates, lengths)]

    def best(self, passage: str) -> tuple[str, float] | None:
        """The most similar licence, the first by name if several are."""
        if len(passage) < 2 * self.shortest:
            return None
        own = word_pairs(passage)
        if not self.shortest <= len(own) <= self.longest:
            return None
        shared: dict[int, int] = defaultdict(int)
        for pair in own & self.by_pair.keys():
            for number in self.by_pair[pair]:
                size = len(self.templates[number][1])
                if self.least * (len(own) + size) <= 2 * min(len(own), size):
                    shared[number] += 1
        telling = telling_words(words_of(passage)) if shared else None
        scores = [(-2 * n / (len(own) + len(self.templates[t][1])), self.templates[t][0])
                  for t, n in shared.items() if self.telling[t] == telling]
        score, name = min(scores, default=(0.0, ""))
        return (name, -score) if scores and -score >= self.least else None

    def runs(self, words: list[str]) -> list[tuple[str, float, str]]:
        """Licence, similarity and words of the runs that resemble a template; of overlapping ones, the most similar.

        The most similar run begins and ends with a pair of the template, so only those are tried.
        """
        pairs = list(zip(words, words[1:]))
        places: dict[int, list[int]] = defaultdict(list)
        for place, pair in enumerate(pairs):
            if pair in self.by_pair:
                for number in self.by_pair[pair]:
                    places[number].append(place)
        similar = []
        for number, at in places.items():
            (name, template), (fewest, longest) = self.templates[number], self.bounds[number]
            for start, enough in zip(at, at[fewest - 1:]):
                if enough - start >= longest:
                    continue
                own, shared, best, end = set(), 0, 0.0, start
                for place in range(start, min(start + longest, len(pairs))):
                    if pairs[place] not in own:
                        own.add(pairs[place])
                        shared += pairs[place] in template
                        score = 2 * shared / (len(own) + len(template))
                        if score > best:
                            best, end = score, place + 1
                if (best >= self.least and telling_words(words[start:end + 1]) == self.telling[number]
                        and _DENYING.isdisjoint(words[max(start - 3, 0):start])):
                    similar.append((-best, name, start, end))
        found, covered = [], bytearray(len(pairs))
        for score, name, start, end in sorted(similar):
            if not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                found.append((name, -score, " ".join(words[start:end + 1])))
        return found

    def scan(self, text: str) -> list[dict]:
        """Best similarity and number of passages for each licence found in a text."""
        lines = text.split("\n")
        passages = lines + (re.split(r"\n\s*\n", text) if "" in map(str.strip, lines) else [])
        if len(lines) > 1:
            passages.append(text)
        found: dict[str, list[float]] = defaultdict(list)
        counted: dict[str, list[str]] = defaultdict(list)
        for passage in dict.fromkeys(passages):
            hit = self.best(passage)
            if hit:
                found[hit[0]].append(hit[1])
                counted[hit[0]].append(f" {' '.join(words_of(passage))} ")
        for name, score, run in self.runs(words_of(text)):
            if not any(f" {run} " in passage for passage in counted[name]):
                found[name].append(score)
                counted[name].append(f" {run} ")
        return [{"license": name, "similarity": max(s), "passages": len(s)} for name, s in sorted(found.items())]


_FOUND = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType()),
                                   T.StructField("passages", T.IntegerType())]))
_FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("passages", pa.int32())]))


def find_licenses(docs: DataFrame, text: str = "text", templates: dict[str, list[str]] = TEMPLATES,
                  least: float = 0.8, output: str = "licenses") -> DataFrame:
    """Add an array of ``license``, ``similarity`` and ``passages``, sorted by name.

    It is empty for null and empty texts and where nothing reaches ``least``.  Each different line,
    each paragraph and the whole text count as passages, and so does a notice inside a longer one
    unless a passage that counts has the same words.  Version numbers and words such as ShareAlike,
    Lesser or not must agree with the notice's.  Of equally similar licences, the first by name
    counts.  Repeated rows agree, and other columns stay, but one named ``output`` is replaced.
    """
    def run(texts: pa.Array) -> pa.Array:
        scanner = Scanner(templates, least)
        return pa.array([scanner.scan(t) for part in text_runs(texts) for t in part], _FOUND_ARROW)

    return docs.withColumn(output, F.arrow_udf(run, _FOUND).asNondeterministic()(F.col(text)))
