"""Find licence notices in texts.

A notice is compared with templates by the Dice coefficient of their word
bigrams: twice the shared bigrams over all bigrams of both. Runs of bigrams that
occur in any template are found first. A changed word parts a notice into several
runs, so neighbouring runs are also compared joined, as far as the words between
them leave the threshold in reach.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halyard.llm.decontamination import tokens
from halyard.llm.symbols import gram_hashes, mix, running_hash, text_arrays, text_steps
from halyard.sources.tables import table_path

# The conditions that the two- and three-clause licences share.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.")

#: Wordings of common licence notices, with their SPDX identifiers.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-3-Clause", _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of "
                 "the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
                  "a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)


def bigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next, and each text's first one. The last
    word of a text has no next and gets 0."""
    words, at = tokens(data, bounds)
    pairs = np.zeros(len(words), np.uint64)
    if len(words) > 1:
        pairs[:-1] = mix(gram_hashes(running_hash(words), 2))
    pairs[at[1:][at[1:] > at[:-1]] - 1] = 0
    return pairs, at


class Templates:
    """Template bigrams, ready to be compared with stretches of text."""

    def __init__(self, templates: Sequence[tuple[str, str]], least: float):
        pairs, at = bigrams(*text_arrays(pa.array([t for _, t in templates], pa.string())))
        self.sets = [frozenset(pairs[a:b][pairs[a:b] > 0].tolist()) for a, b in zip(at[:-1], at[1:])]
        self.known = np.unique(pairs[pairs > 0])
        self.quick = np.zeros(1 << 20, bool)
        self.quick[self.known >> np.uint64(44)] = True
        self.least = least
        #: the share of known bigrams that a notice has at least
        self.dense = least / (2 - least)
        self.longest = np.diff(at).max() / self.dense
        self.smallest = min(map(len, self.sets)) * least / (2 - least)

    def notices(self, pairs: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """(text, Dice coefficient, template) of every notice."""
        hit = np.flatnonzero(self.quick[pairs >> np.uint64(44)] & (pairs > 0))
        hit = hit[np.isin(pairs[hit], self.known)]
        if not len(hit):
            return
        text = np.searchsorted(at, hit, "right") - 1
        other = np.diff(text) > 0
        new = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | other)))
        first, last = hit[new], hit[np.append(new[1:], len(hit)) - 1]
        before = np.append(new, len(hit))
        far = (first[1:] - last[:-1] > (1 - self.dense) * self.longest + 1) | (np.diff(text[new]) > 0)
        cuts = np.concatenate(([0], np.flatnonzero(far) + 1, [len(new)]))
        enough = np.flatnonzero(before[cuts[1:]] - before[cuts[:-1]] >= self.smallest)
        for low, high in zip(cuts[enough].tolist(), cuts[enough + 1].tolist()):
            begin, end, hits = first[low:high].tolist(), last[low:high].tolist(), before[low:high + 1].tolist()
            options = []
            for i, a in enumerate(begin):
                for j in range(i, len(end)):
                    length, known = end[j] - a + 1, hits[j + 1] - hits[i]
                    if length > self.longest:
                        break
                    if known >= self.smallest and known >= self.dense * length:
                        dice, nth, gain = self.best(pairs[a:end[j] + 1].tolist())
                        if nth >= 0:
                            options.append((gain, dice, -i, j, nth))
            taken: list[tuple[int, int]] = []
            for _, dice, i, j, nth in sorted(options, reverse=True):
                if all(j < a or -i > b for a, b in taken):
                    taken.append((-i, j))
                    yield int(text[new[low]]), dice, nth

    def best(self, found: list[int]) -> tuple[float, int, int]:
        """Highest Dice coefficient, its template (-1 below the threshold), and
        how many more bigrams of the text are in the template than are not."""
        mine = frozenset(found) - {0}
        top = (0.0, -1, 0)
        for nth, other in enumerate(self.sets):
            # even if the smaller set lay wholly in the larger one
            if 2 * min(len(mine), len(other)) < self.least * (len(mine) + len(other)):
                continue
            dice = 2 * len(mine & other) / (len(mine) + len(other))
            if dice >= self.least and dice > top[0]:
                top = (dice, nth, 2 * len(mine & other) - len(mine))
        return top


def find_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """Licences that whole texts name, one row per document and licence.

    ``templates`` are pairs of a licence name and a wording of at least three
    words. Returns ``doc_id``, ``license``, ``dice`` (of the closest notice)
    and ``notices`` (how many there are). Case and punctuation do not count.
    Among equally close templates the first one counts. Null and empty texts
    name none; other columns are ignored."""
    names = [n for n, _ in templates]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates, least)
        for batch, data, bounds in text_steps(batches):
            pairs, at = bigrams(data, bounds)
            found: dict[tuple[int, str], tuple[float, int]] = {}
            for text, dice, nth in known.notices(pairs, at):
                best, times = found.get((text, names[nth]), (0.0, 0))
                found[text, names[nth]] = (max(best, dice), times + 1)
            rows = np.array([t for t, _ in found], np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)),
                "license": pa.array([n for _, n in found], pa.string()),
                "dice": pa.array([d for d, _ in found.values()], pa.float64()),
                "notices": pa.array([n for _, n in found.values()], pa.int64())})

    return documents.select("doc_id", "text").where("text is not null").mapInArrow(
        scan, "doc_id long, license string, dice double, notices long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
