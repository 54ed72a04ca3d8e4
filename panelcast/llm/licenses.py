"""Finding licence texts by their rarest words and the places those have in each template.

Every template word knows its templates and positions there.  A file's licence words with the
highest inverse document frequency in the corpus vote for the places where a template could
start; the phrases that the licence cannot do without are then checked word by word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import alnum_words, columns, utf8

# Names that licence notices go by, and their labels: matched word for word.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening or central passages of public licences, with phrases each of them must have.
PASSAGES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    "apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied.",
        ["in compliance with the license", "apache org licenses"]),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ["you can redistribute it and or modify it", "as published by the free software foundation"]),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ["redistribution and use in source and binary forms", "following conditions are met"]),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ["for any purpose with or without fee", "hereby granted provided that the above copyright notice"]),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ["subject to the terms of the mozilla public license"]),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ["free and unencumbered software released into the public domain"]),
}

# Further wordings in use, with the label of the licence and the phrases each must have.
WORDINGS = [
    ("isc",
     "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies.",
     ["for any purpose with or without fee", "hereby granted provided that the above copyright notice"]),
    ("gpl",
     "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License version 2 as published by the Free Software Foundation",
     ["you can redistribute it and or modify it", "as published by the free software foundation"]),
    ("bsd",
     "Redistribution and use in source and binary forms are permitted provided that the above copyright notice and "
     "this paragraph are duplicated in all such forms",
     ["redistribution and use in source and binary forms", "are duplicated in all such forms"]),
    ("mpl",
     "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
     "use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.mozilla.org/MPL/",
     ["are subject to the mozilla public license version"]),
]


@dataclass
class Template:
    """``required`` holds the phrases to verify, each with its place in ``words``."""

    label: str
    words: list[bytes]
    required: list[tuple[int, list[bytes]]]
    is_name: bool


def _find(words: list[bytes], phrase: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def templates() -> list[Template]:
    """All names and passages as word sequences."""
    out = []
    for phrase, label in NAMES.items():
        words = alnum_words(phrase.encode())
        out.append(Template(label, words, [(0, words)], True))
    for label, text, phrases in [*((k, *x) for k, x in PASSAGES.items()), *WORDINGS]:
        words = alnum_words(text.encode())
        required = [alnum_words(x.encode()) for x in phrases]
        out.append(Template(label, words, [(_find(words, x), x) for x in required], False))
    return out


class RareWordIndex:
    """Postings (template, position) of the ``rare`` words of each template with the highest IDF."""

    def __init__(self, known: list[Template], idf: dict[bytes, float], rare: int = 6, least_share: float = 0.8):
        self.templates, self.least_share = known, least_share
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for t, template in enumerate(known):
            ranked = sorted(set(template.words), key=lambda w: (-idf.get(w, math.inf), w))
            chosen = ranked[:1 if template.is_name else rare]
            places = [i for i, w in enumerate(template.words) if w in chosen]
            self.needed.append(1 if template.is_name else max(2, len(places) // 2))
            for i in places:
                self.postings[template.words[i]].append((t, i))

    def search(self, words: list[bytes]) -> list[tuple[Template, int, float]]:
        """Where templates start, and the share of their words found in place.

        A start below zero means that the text begins after the template's first words.
        """
        votes: Counter[tuple[int, int]] = Counter()
        postings = self.postings
        for at, word in enumerate(words):
            if word in postings:
                votes.update((t, at - i) for t, i in postings[word])
        found = []
        for (t, start), n in votes.items():
            template = self.templates[t]
            if n < self.needed[t] or any(
                    start + i < 0 or words[start + i:start + i + len(phrase)] != phrase for i, phrase in template.required):
                continue
            pairs = zip(template.words[max(0, -start):], words[max(0, start):])
            share = sum(a == b for a, b in pairs) / len(template.words)
            if share >= self.least_share:
                found.append((template, start, share))
        return found


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many texts of ``docs`` each of ``words`` occurs; counted over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words.intersection(alnum_words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = (docs.select(utf8(F.col("text")).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r["word"]): r["n"] for r in rows}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` plus n_words, names (array of label, first word), labels and score.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII characters.
    ``names`` has every place where a licence name stands; ``labels`` the distinct labels of
    names and passages, sorted; ``score`` the largest share of a template found in place, 0
    without any and 1 for a name.

    A passage counts if its required phrases stand where the template has them and 80 % of its
    words agree.  NULL and empty texts have no words and no labels.  Repeated rows are scanned
    each on its own, and columns of ``docs`` with these names are replaced.
    """
    known = templates()
    counts = word_frequencies(docs, {w for t in known for w in t.words})
    idf = {w: -math.log(n) for w, n in counts.items()}
    kind = pa.struct([("n_words", pa.int64()), ("names", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
                      ("labels", pa.list_(pa.string())), ("score", pa.float64())])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = RareWordIndex(known, idf)
        for texts in batches:
            out = []
            for text in texts:
                words = alnum_words(text.as_py())
                found = index.search(words)
                out.append({
                    "n_words": len(words),
                    "names": [{"label": t.label, "first": at} for t, at, _ in found if t.is_name],
                    "labels": sorted({t.label for t, _, _ in found}),
                    "score": max((share for _, _, share in found), default=0.0)})
            yield pa.array(out, kind)

    result = "n_words long, names array<struct<label: string, first: long>>, labels array<string>, score double"
    found = F.arrow_udf(scan, result).asNondeterministic()(utf8(F.col("text")))
    return docs.select(*columns(docs, "n_words", "names", "labels", "score"), found.alias("licence scan")).select(
        *columns(docs, "n_words", "names", "labels", "score"), "`licence scan`.*")
