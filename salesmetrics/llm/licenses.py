"""License scans of file trees by sparse TF-IDF vectors.

Every run of adjacent lines of a file is compared with notices of known licenses
by the cosine of TF-IDF vectors, so that a notice is found however its lines are
wrapped and whatever stands around it. A licence file is also compared as a
whole, and with complete license texts. A file without a notice of its own takes
the license of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.words import LETTER, text_slices, words_of
from salesmetrics.session import checkpoint_root


def stored_texts(folder: str) -> list[tuple[str, str]]:
    """(license, text) of each file in a folder of ``license_texts``; files are named by license."""
    files = (resources.files("salesmetrics.llm") / "license_texts" / folder).iterdir()
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)


# Usual notices, each with the identifier of its license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    *stored_texts("notices"),
]
# Complete texts, as licence files hold them.
FULL_TEXTS = stored_texts("full")
LICENSE_FILE = r"(?i)^(license|licence|copying)(\.[^/]*)?$"
MIN_COSINE = 0.8

_TERM = re.compile(r"[a-z0-9\x80-\U0010ffff]+")
TERM_BYTES = LETTER.copy()
TERM_BYTES[0x30:0x3A] = True


def terms_of(text: str) -> Counter:
    return Counter(_TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text)))


class Notices:
    """TF-IDF vectors of notices and full texts, and the telling terms without which no lines can be close to a notice."""

    def __init__(self, notices: Sequence[tuple[str, str]], full_texts: Sequence[tuple[str, str]], files_with: dict[str, int], files: int, least: float):
        counts = [terms_of(text) for _, text in (*notices, *full_texts)]
        terms = sorted(set().union(*counts))
        hashes = term_hashes(terms)
        order = np.argsort(hashes)
        row = {terms[i]: n for n, i in enumerate(order)}
        self.licenses = [license_ for license_, _ in (*notices, *full_texts)]
        self.notices, self.least, self.unseen = len(notices), least, math.log(1 + files) + 1
        self.hashes = hashes[order]
        self.idf = np.array([math.log((1 + files) / (1 + files_with.get(terms[i], 0))) + 1 for i in order])
        self.vectors = np.zeros((len(terms), len(counts)))  # a column for each notice or text
        for column, count in enumerate(counts):
            for term, n in count.items():
                self.vectors[row[term], column] = n * self.idf[row[term]]
        self.vectors /= np.sqrt((self.vectors**2).sum(0))
        self.telling = np.zeros(len(terms), bool)
        rarest = np.argsort(-self.idf, kind="stable")
        for vector in self.vectors.T[: self.notices]:
            own = rarest[vector[rarest] > 0]
            rest = 1 - np.r_[0, np.cumsum(vector[own] ** 2)[:-1]]
            self.telling[own[rest >= least * least - 1e-9]] = True  # what is left after these cannot reach the least cosine
        # a run of more words than this holds too much besides a notice
        self.reach = 2 * max(sum(c.values()) for c in counts[: self.notices])

    def nearest(self, hashes: np.ndarray, row: np.ndarray, line: np.ndarray, columns: int) -> tuple[float, str]:
        """(cosine, license) of the run of lines that is closest to one of the first ``columns`` vectors.

        Words come as hashes, rows of ``vectors`` (-1 for other words) and the lines they stand in.
        """
        seen = np.unique(row[row >= 0])
        possible = np.flatnonzero((self.vectors[seen, :columns] ** 2).sum(0) >= self.least**2 - 1e-9)
        if not len(possible):
            return 0.0, ""
        _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
        known = row[first] >= 0
        idf = np.where(known, self.idf[row[first]], self.unseen)
        line = np.cumsum(np.r_[0, np.diff(line) > 0])
        n = int(line[-1]) + 1
        lines = np.bincount(line * len(first) + term, minlength=n * len(first)).reshape(n, -1) * idf
        # sums over all lines before i give those of any run from i to j: its squared length and its products
        products = np.zeros((n + 1, n + 1))
        products[1:, 1:] = (lines @ lines.T).cumsum(0).cumsum(1)
        before = products.diagonal()
        length = before[:, None] + before - 2 * products
        np.fill_diagonal(length, np.inf)
        length = np.sqrt(length)
        best = []
        for column in possible:
            shared = np.r_[0, np.cumsum(lines[:, known] @ self.vectors[row[first][known], column])]
            best.append((round(float(((shared - shared[:, None]) / length).max()), 9), self.licenses[column]))
        return max(best)

    def areas(self, line: np.ndarray, hits: np.ndarray) -> Iterator[slice]:
        """Words of whole lines that hold every run of up to ``reach`` words around the hits."""
        long = np.bincount(line)[line[hits]] > self.reach
        for n in np.unique(line[hits[long]]):  # no run can join such a line with others
            yield slice(*np.searchsorted(line, [n, n + 1]))
        hits = hits[~long]
        while len(hits):
            last = hits[np.searchsorted(hits, hits[0] + self.reach, side="right") - 1]
            begin, end = hits[0] - self.reach, last + self.reach + 1
            yield slice(
                np.searchsorted(line, line[begin - 1], side="right") if begin > 0 else 0,
                np.searchsorted(line, line[end]) if end < len(line) else len(line),
            )
            hits = hits[hits > last]

    def scan(self, texts: pa.Array, whole: np.ndarray) -> Iterator[tuple[int, float, str]]:
        """(text, cosine, license) of the best lines, or whole text where ``whole`` says so, that are close enough."""
        for slice_ in text_slices(texts):
            words = words_of(slice_, TERM_BYTES)
            row = np.searchsorted(self.hashes, words.hash).clip(max=len(self.hashes) - 1)
            row[self.hashes[row] != words.hash] = -1
            hits = np.flatnonzero((row >= 0) & self.telling[row])
            ends = np.searchsorted(hits, words.first)
            size = np.diff(words.first)
            for t in np.flatnonzero((np.diff(ends) > 0) | (whole[slice_.first : slice_.first + len(slice_)] & (size > 0))):
                own = slice(words.first[t], words.first[t + 1])
                hash_, at = words.hash[own], row[own]
                best = (0.0, "")
                if whole[slice_.first + t]:
                    best = self.nearest(hash_, at, np.zeros(len(at), int), len(self.licenses))
                if ends[t] < ends[t + 1]:
                    breaks = np.flatnonzero(slice_.data[slice_.offsets[t] : slice_.offsets[t + 1]] == 0x0A)
                    line = np.searchsorted(breaks, words.start[own] - slice_.offsets[t])
                    for area in self.areas(line, hits[ends[t] : ends[t + 1]] - words.first[t]):
                        best = max(best, self.nearest(hash_[area], at[area], line[area], self.notices))
                if best[0] >= self.least:
                    yield slice_.first + int(t), *best


def term_hashes(terms) -> np.ndarray:
    texts = next(text_slices(pa.array(sorted(terms), pa.string()), 1 << 30))
    return words_of(texts, TERM_BYTES).hash


def count_files(texts: DataFrame, terms: Sequence[str]) -> dict[str, int]:
    """In how many texts each term occurs, counted over all of them."""
    hashes = term_hashes(terms)
    names = dict(zip(hashes.tolist(), sorted(terms)))
    known = np.sort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for slice_ in text_slices(batch.column(0)):
                words = words_of(slice_, TERM_BYTES)
                at = np.searchsorted(known, words.hash).clip(max=len(known) - 1)
                found = np.flatnonzero(known[at] == words.hash)
                text = np.searchsorted(words.first, found, side="right") - 1
                total += np.bincount(np.unique(text * len(known) + at[found]) % len(known), minlength=len(known))
        yield pa.record_batch([pa.array(np.arange(len(known))), pa.array(total)], names=["term", "n"])

    sums = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    return {names[int(known[r["term"]])]: r["n"] for r in sums}


def scan_licenses(
    files: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    least: float = MIN_COSINE,
    path_col: str = "path",
    text_col: str = "text",
    full_texts: Sequence[tuple[str, str]] = FULL_TEXTS,
) -> DataFrame:
    """(path, found, cosine, license, from_directory) of every file.

    ``found`` is the license that the file itself names, ``license`` that or the
    inherited one, and ``from_directory`` the directory it was inherited from
    (the root is ""). All are null where nothing is found. Null texts are empty;
    a file without a path inherits nothing. Rows that repeat a path are all kept.
    """
    checkpoint_root(files.sparkSession)
    terms = sorted({t for _, text in (*notices, *full_texts) for t in terms_of(text)})
    known = Notices(notices, full_texts, count_files(files.select(text_col), terms), files.count(), least)
    name = F.substring_index("path", "/", -1)
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text")).select(
        "path", "text", F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)).alias("whole")
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, cosine = [None] * batch.num_rows, [None] * batch.num_rows
            for text, value, license_ in known.scan(batch["text"], batch["whole"].to_numpy(zero_copy_only=False)):
                found[text], cosine[text] = license_, value
            columns = [batch["path"], batch["whole"], pa.array(found, pa.string()), pa.array(cosine, pa.float64())]
            yield pa.record_batch(columns, names=["path", "whole", "found", "cosine"])

    scanned = (
        rows.mapInArrow(scan, "path string, whole boolean, found string, cosine double")
        .withColumn("directory", F.when(F.instr("path", "/") > 0, F.regexp_extract("path", r"(?s)^(.*)/", 1)).otherwise(F.substring("path", 1, 0)))
        .checkpoint()
    )
    licensed = (
        scanned.where("whole and found is not null")
        .groupBy(F.col("directory").alias("above"))
        .agg(F.max(F.struct("cosine", "found")).alias("best"))
        .select("above", F.col("best.found").alias("inherited"))
    )
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        scanned.where("found is null and directory is not null")
        .select("directory")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("directory")
        .agg(F.max(F.struct(F.length("above"), "above", "inherited")).alias("near"))
        .select("directory", F.col("near.above").alias("above"), F.col("near.inherited").alias("inherited"))
    )
    own = F.col("found").isNotNull()
    return scanned.join(nearest, "directory", "left").select(
        F.col("path").alias(path_col),
        "found",
        "cosine",
        F.coalesce("found", "inherited").alias("license"),
        F.when(~own, F.col("above")).alias("from_directory"),
    )
