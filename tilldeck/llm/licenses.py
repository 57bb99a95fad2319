"""Find license notices in texts with MinHash over overlapping windows.

Texts are cut into overlapping windows of 4, 2 and 1 shingles (runs of five
words), one of each length starting at every shingle. The minimum hash of a
window is its key, and each length is a band of its own. A notice is cut into
segments of one of these lengths, short enough that there are more segments
than shingles that a text may lack. So at least one segment of every notice to
be found is untouched in the text, where it is a window itself: its key always
meets. (A text that holds the notice only in scattered, overlapping scraps may
escape.) Texts that share no key are done. For the others the notice itself is
checked: four fifths of its shingles must occur in the text. Of notices that
differ in little but the license or its version, the one found most fully counts.
License ids after `SPDX-License-Identifier:` are read as they stand.

Only built-in functions run on the texts.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilldeck.llm.wording import let

SHINGLE_WORDS = 5
LENGTHS = (4, 2, 1)
CONTAINED = 0.8
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Notices by license id.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
]
#: Notices that share this part of their shingles are wordings of one another.
ALIKE = 0.5
SPDX_ID = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)"


def shingles(text: Column) -> Column:
    """Hashes of the runs of five words of a text, in order; empty with fewer words."""
    plain = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "))
    run = lambda parts, i: F.xxhash64(*(F.get(parts, i + k) for k in range(SHINGLE_WORDS)))
    starts = lambda parts: F.sequence(F.lit(0), F.size(parts) - SHINGLE_WORDS)
    some = lambda parts: F.when(F.size(parts) >= SHINGLE_WORDS, F.transform(starts(parts), lambda i: run(parts, i)))
    return F.coalesce(let(F.split(plain, " "), some), F.array().cast("array<bigint>"))


def spdx_licenses(text: Column) -> Column:
    """Ids named in SPDX lines, without exceptions and without `-only`, `-or-later` and `+`; BSD variants are BSD."""
    bare = lambda told: F.regexp_replace(told, r"(?i)[ \t]+WITH[ \t]+[^ \t]+|[()+]|-only\b|-or-later\b", "")
    ids = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX)), lambda told: F.split(bare(told), r"(?i)[ \t]+(?:AND|OR)[ \t]+")))
    named = F.transform(ids, lambda one: F.when(one.rlike("(?i)^BSD-"), F.lit("BSD")).otherwise(one))
    return F.when(F.contains(F.lower(text), F.lit("spdx-license-identifier")), named).otherwise(F.array().cast("array<string>"))


def doubled(lowest: Column, length: int) -> Column:
    """Minimum hashes of windows of twice the `length`, from those of windows of that length."""
    return F.transform(lowest, lambda value, i: F.least(value, F.get(lowest, i + length)))


def segment_length(n_shingles: int) -> int:
    """The longest window length that cuts a notice into more segments than shingles it may lack."""
    lacking = n_shingles - math.ceil(CONTAINED * n_shingles)
    return next(length for length in LENGTHS if n_shingles // length > lacking)


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> list[dict]:
    """Per notice: license, distinct shingles, the length of its segments and their keys."""
    told = spark.createDataFrame(notices, "license string, notice string")
    told = told.select("license", shingles(F.col("notice")).alias("codes")).where(F.size("codes") > 0)
    table = []
    for row in told.collect():
        codes = list(dict.fromkeys(row.codes))
        # Where a notice repeats itself, one lacking shingle may touch two segments.
        length = segment_length(len(codes)) if len(codes) == len(row.codes) else 1
        keys = [min(codes[start : start + length]) for start in range(0, len(codes) - length + 1, length)]
        table.append({"license": row.license, "codes": codes, "length": length, "keys": keys})
    return table


def with_licenses(docs: DataFrame, text_col: str = "text", notices=None, name: str = "licenses") -> DataFrame:
    """`docs` with a sorted array `name` of the licenses whose notices or SPDX ids occur in the text.

    NULL, empty and short texts have none, and notices of fewer than five words
    never match.
    """
    known = notice_table(docs.sparkSession, notices or NOTICES)
    if not known:
        return docs.withColumn(name, F.array().cast("array<string>"))
    longs = lambda values: F.array(*(F.lit(value) for value in values))
    none = F.array().cast("array<string>")
    keys = {length: sorted({key for n in known if n["length"] == length for key in n["keys"]}) for length in LENGTHS}

    def checked(codes: Column, bands: dict[int, Column]) -> Column:
        """Licenses of the notices that share a key and whose shingles are there."""
        share = lambda n: F.size(F.array_intersect(longs(n["codes"]), codes)) / F.lit(float(len(n["codes"])))
        shares = [F.when(F.arrays_overlap(longs(n["keys"]), bands[n["length"]]), share(n)).otherwise(0.0) for n in known]

        def fullest(held: Column) -> Column:
            hits = []
            for i, n in enumerate(known):
                alike = [
                    k for k, other in enumerate(known)
                    if other["license"] != n["license"] and len({*n["codes"]} & {*other["codes"]}) >= ALIKE * len(n["codes"])
                ]
                best = reduce(and_, (held[i] >= held[k] for k in alike), held[i] >= CONTAINED)
                hits.append(F.when(best, F.lit(n["license"])))
            return F.array_compact(F.array(*hits))

        return let(F.array(*shares), fullest)

    def found(ones: Column, twos: Column, fours: Column) -> Column:
        bands = {1: ones, 2: twos, 4: fours}
        shared = [F.arrays_overlap(longs(keys[length]), bands[length]) for length in LENGTHS if keys[length]]
        return F.when(reduce(or_, shared), checked(ones, bands)).otherwise(none)

    def windows(ones: Column) -> Column:
        return let(doubled(ones, 1), lambda twos: let(doubled(twos, 2), lambda fours: found(ones, twos, fours)))

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn(name, F.array_sort(F.array_union(let(shingles(text), windows), spdx_licenses(text))))
