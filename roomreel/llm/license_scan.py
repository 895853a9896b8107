"""Find licence notices in texts and name their family.

Every line goes through a logistic regression over its words and word pairs, trained on
the notices below and on ordinary paragraphs of the corpus.  One class stands for everything
that is no known licence; how sure the model must be before a paragraph leaves that class is
set on ordinary paragraphs that it wasn't trained on.  What passes is confirmed by the share of
a known notice's word pairs that the line contains.  Notices are often wrapped, so neighbouring
lines are also read as one paragraph, and the stretch most like a notice is judged the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomreel.llm.text import batch_words, mix, text_slices

# Usual wordings of notices, by licence family.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
               "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Use of this source code is governed by a BSD-style license.",
            "Released under the BSD 3-Clause License.",
            "Licensed under the BSD 2-Clause License.",
            "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.",
            "This work is released under CC0 1.0 Universal.",
            "SPDX-License-Identifier: CC0-1.0"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
              "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                 "Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.",
                 "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                 "Text is available under the Creative Commons Attribution-ShareAlike License.",
                 "Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
                 "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, "
            "or (at your option) any later version.",
            "Released under the GNU GPL v3.",
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation; either version 2 of the License, "
            "or (at your option) any later version.",
            "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
            "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-or-later",
            "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Released under the ISC License.", "SPDX-License-Identifier: ISC"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation.",
             "Licensed under the GNU Lesser General Public License, version 2.1.",
             "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
             "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
             "SPDX-License-Identifier: LGPL-2.1-only", "SPDX-License-Identifier: LGPL-2.1-or-later",
             "SPDX-License-Identifier: LGPL-3.0-only", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
            "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0.",
            "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved. No part of this work may be reproduced "
                 "without written permission."],
}
FAMILIES = sorted(NOTICES)
UNKNOWN = len(FAMILIES)

SAMPLE_TEXTS = 300   # texts that teach the model what is no licence, by at most
SAMPLE_LINES = 20    # paragraphs each, drawn at random from those of at most
SAMPLE_CHARS = 2000  # characters
FEATURES = 1 << 15
MIN_SHARE = 0.6      # of a notice's word pairs that a paragraph must contain
_U64 = np.uint64
# Marks before the lines of a comment or quotation.
_MARKS = batch_words(pa.array(["# ## * ** // /// /* /** */ -- ; ;; % %% ! > | <!-- --> .. dnl rem"]))[0]


def _features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and pairs of neighbours, and the paragraph each belongs to."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    same = owner[1:] == owner[:-1]
    pairs = mix(words[:-1] * _U64(3) + words[1:])[same]
    return np.concatenate([words, pairs]), np.concatenate([owner, owner[1:][same]])


def _pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(mix(words[:-1] * _U64(3) + words[1:]))


class LicenceModel:
    """Weights (FEATURES, families + unknown), bias, and how probable a family must be."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, UNKNOWN + 1), np.float32)
        self.bias = np.zeros(UNKNOWN + 1, np.float32)
        self.least = 0.5
        notices = [(FAMILIES.index(f), n) for f in FAMILIES for n in NOTICES[f]]
        words, bounds = batch_words(pa.array([n for _, n in notices]))
        self.notices = [(f, _pairs(words[a:b])) for (f, _), a, b in zip(notices, bounds, bounds[1:])]
        # All notices' pairs in order, and the notice each belongs to.
        pairs = np.concatenate([n for _, n in self.notices])
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.pair_notice = np.repeat(np.arange(len(self.notices)), [len(n) for _, n in self.notices])[order]

    def probabilities(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Of every class, for each paragraph."""
        n = len(bounds) - 1
        features, owner = _features(words, bounds)
        at = (features & _U64(FEATURES - 1)).astype(np.int64)
        sums = np.stack([np.bincount(owner, self.weights[at, c], n) for c in range(UNKNOWN + 1)], axis=1)
        scores = sums / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1))[:, None] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, texts: list[str], labels: list[int], rounds: int = 150, rate: float = 4.0) -> None:
        """Gradient descent on the log-loss, every class weighing the same."""
        words, bounds = batch_words(pa.array(texts, pa.string()))
        features, owner = _features(words, bounds)
        at = (features & _U64(FEATURES - 1)).astype(np.int64)
        size = 1 / np.sqrt(np.maximum(np.bincount(owner, minlength=len(texts)), 1))
        labels = np.array(labels)
        weight = (1 / np.bincount(labels, minlength=UNKNOWN + 1).clip(1))[labels] / (UNKNOWN + 1)
        for _ in range(rounds):
            error = self.probabilities(words, bounds)
            error[np.arange(len(labels)), labels] -= 1
            error *= weight[:, None]
            self.bias -= (rate * error.sum(axis=0)).astype(np.float32)
            for c in range(UNKNOWN + 1):
                step = np.bincount(at, (error[:, c] * size)[owner], FEATURES)
                self.weights[:, c] -= (rate * step).astype(np.float32)

    def notice_share(self, words: np.ndarray, family: int) -> float:
        """Largest share of a notice of the family that the paragraph's word pairs cover."""
        own = _pairs(words)
        return max((len(np.intersect1d(own, notice, assume_unique=True)) / max(len(notice), 1)
                    for f, notice in self.notices if f == family), default=0.0)


def joined_lines(words: np.ndarray, bounds: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without the comment marks that lines begin with, the line of each, and each line's
    paragraph: neighbouring lines of a text up to one without words."""
    begin = bounds[:-1][np.diff(bounds) > 0]
    keep = np.ones(len(words), bool)
    keep[begin[np.isin(words[begin], _MARKS)]] = False
    line = np.repeat(np.arange(len(text)), np.diff(bounds))[keep]
    empty = np.bincount(line, minlength=len(text)) == 0
    return words[keep], line, np.cumsum(empty | (np.diff(text, prepend=-1) != 0))


def notices_in_paragraphs(model: LicenceModel, words: np.ndarray, line: np.ndarray,
                          paragraph: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
    """(first line, last line, family, probability, share) of each family's best notice in each
    paragraph, wherever its lines break and whatever stands around it.  Where notices of several
    families fit the same words, as related licences do, the one that fits best counts."""
    if len(words) < 2:
        return
    pairs = mix(words[:-1] * _U64(3) + words[1:])
    inside = paragraph[line]
    low, high = (np.searchsorted(model.pairs, pairs, side) for side in ("left", "right"))
    at = np.flatnonzero((high > low) & (inside[1:] == inside[:-1]))
    times = (high - low)[at]
    place = np.repeat(at, times)
    notice = model.pair_notice[np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low[at], times)]
    group = inside[place].astype(np.int64) * len(model.notices) + notice
    order = np.argsort(group, kind="stable")
    place, group = place[order], group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.array([len(n) for _, n in model.notices])
    enough = np.diff(starts, append=len(group)) >= MIN_SHARE * sizes[group[starts] % len(sizes)]
    best = {}
    for a, b in zip(starts[enough].tolist(), np.append(starts, len(group))[1:][enough].tolist()):
        family, known = model.notices[group[a] % len(sizes)]
        # The stretch of up to twice the notice's length that holds most of its pairs.
        found = place[a:b]
        ends = np.searchsorted(found, found + 2 * len(known))
        first = int(np.argmax(ends - np.arange(len(found))))
        stretch = words[found[first]:found[ends[first] - 1] + 2]
        share = len(np.intersect1d(_pairs(stretch), known, assume_unique=True)) / len(known)
        if share < MIN_SHARE:
            continue
        chances = model.probabilities(stretch, np.array([0, len(stretch)]))[0]
        if 1 - chances[UNKNOWN] >= model.least and chances[:UNKNOWN].argmax() == family:
            begin, end = int(found[first]), int(found[ends[first] - 1]) + 1
            fits = best.setdefault(int(inside[begin]), {})
            if family not in fits or share > fits[family][0]:
                fits[family] = share, begin, end, float(chances[family])
    for fits in best.values():
        taken = []
        for family, (share, begin, end, chance) in sorted(fits.items(), key=lambda f: -f[1][0]):
            if all(end < a or b < begin for a, b in taken):
                taken.append((begin, end))
                yield int(line[begin]), int(line[end]), family, chance, share


def train_licence_model(ordinary: list[str]) -> LicenceModel:
    """A model of NOTICES against ``ordinary`` paragraphs; every second one of these is kept
    out of training to set the least probability of a licence."""
    model, rng = LicenceModel(), np.random.default_rng(3)
    words, bounds = batch_words(pa.array(ordinary, pa.string()))
    known = set(np.concatenate([n for _, n in model.notices]).tolist())
    # A paragraph that shares word pairs with a notice may be one; it teaches nothing.
    clean = [t for t, a, b in zip(ordinary, bounds, bounds[1:]) if b > a and known.isdisjoint(_pairs(words[a:b]).tolist())]
    texts, labels = clean[::2], [UNKNOWN] * len(clean[::2])
    for f, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            tokens = notice.split()
            for k in range(12):  # whole, cut, and with text of the corpus around it
                start = int(rng.integers(0, max(1, len(tokens) // 4))) if k % 3 == 1 else 0
                text = " ".join(tokens[start:])
                if k % 3 == 2 and clean:
                    text += " " + " ".join(clean[int(rng.integers(len(clean)))].split()[:8])
                texts.append(text)
                labels.append(f)
    model.fit(texts, labels)
    if clean[1::2]:
        unseen = model.probabilities(*batch_words(pa.array(clean[1::2], pa.string())))
        model.least = float(max(0.5, np.quantile(1 - unseen[:, UNKNOWN], 0.999)))
    return model


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch):
                paragraphs = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
                owner = pc.list_parent_indices(paragraphs).to_numpy()
                first = np.searchsorted(owner, np.arange(part.num_rows))
                words, bounds = batch_words(paragraphs.flatten())
                chances = model.probabilities(words, bounds)
                family = chances[:, :UNKNOWN].argmax(axis=1)
                sure = (1 - chances[:, UNKNOWN] >= model.least) & (np.diff(bounds) > 0)
                ids, rows, named = part.column("doc_id").to_pylist(), [], set()
                joined, line, paragraph = joined_lines(words, bounds, owner)
                found = list(notices_in_paragraphs(model, joined, line, paragraph))
                fits = {}  # the best share of a notice on each line
                for begin, end, _, _, share in found:
                    for i in range(begin, end + 1):
                        fits[i] = max(share, fits.get(i, 0))
                for i in np.flatnonzero(sure).tolist():
                    share = model.notice_share(words[bounds[i]:bounds[i + 1]], family[i])
                    if share >= MIN_SHARE and share >= fits.get(i, 0):
                        rows.append((ids[owner[i]], i - int(first[owner[i]]), FAMILIES[family[i]],
                                     float(chances[i, family[i]]), share))
                        named.add((int(paragraph[i]), int(family[i])))
                for i, _, kind, chance, share in found:
                    if (int(paragraph[i]), kind) not in named:
                        rows.append((ids[owner[i]], i - int(first[owner[i]]), FAMILIES[kind], chance, share))
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(
                        columns, [pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()])],
                    ["doc_id", "paragraph", "family", "probability", "notice_share"])

    return scan


def scan_licences(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, family, probability, notice_share): every licence notice in ``docs``,
    on one line or wrapped over several; ``paragraph`` is the line it begins on, counted from 0.

    The model is trained first, on NOTICES and on up to SAMPLE_LINES paragraphs of each of
    SAMPLE_TEXTS texts.  All texts are then scanned whole.  Null and empty texts have no notices; repeated rows are
    reported each time, rows without an id with a null one.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    short = F.filter(F.split("text", "\n"), lambda line: F.length(line) <= SAMPLE_CHARS)
    sample = (texts.where(F.col("text").isNotNull()).limit(SAMPLE_TEXTS)
              .select(F.slice(F.shuffle(short, seed=7), 1, SAMPLE_LINES).alias("lines")).collect())
    model = train_licence_model([line for r in sample for line in r.lines])
    return texts.mapInArrow(_scan(spark.sparkContext.broadcast(model)),
                            "doc_id bigint, paragraph int, family string, probability double, notice_share double")
