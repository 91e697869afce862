"""Standard notices name their own license only, and the join finds what a comparison of all blocks finds."""

import random
import re
import textwrap

from tardy.llm.licenses import CONTAINMENT, find_licenses, notice_matches

# Sentences as published with each license.
STANDARD = {
    "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation',
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met:",
    "boost": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
             "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
             "distribute, execute, and transmit the Software",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                "compliance with the License.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
             "2.0 which is available at",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
           "work.",
} | {label: f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            "as published by the Free Software Foundation, either version 3 of the License, or any later version."
     for label, name in (("gpl", "General Public License"), ("lgpl", "Lesser General Public License"),
                         ("agpl", "Affero General Public License"))} | {
    label: f"This work is licensed under a Creative Commons {name} 4.0 International License."
    for label, name in (("cc-by", "Attribution"), ("cc-by-sa", "Attribution-ShareAlike"),
                        ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc", "Attribution-NonCommercial"),
                        ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))}


def test_standard_notices_name_their_own_license(spark):
    filler = " ".join(f"word{i}" for i in range(60))
    rows = [(f"{label} {n}", f"{filler[:n * 7]}\n{textwrap.fill(text, 70, initial_indent='# ')}\n{filler}")
            for label, text in STANDARD.items() for n in range(8)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r.doc_id: r.labels for r in find_licenses(docs).collect()}
    assert got == {doc_id: [doc_id.split()[0]] for doc_id, _ in rows}


def test_tags_of_source_files(spark):
    texts = ["// SPDX-License-Identifier: MIT\nint x;", "SPDX-License-Identifier:GPL-2.0-or-later", "SPDX-License-Identifier: Own",
             "# SPDX-License-Identifier: CC-BY-SA-4.0 and SPDX-License-Identifier: ISC", "MIT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert got == {0: (["mit"], 1.0), 1: (["gpl"], 1.0), 2: ([], 0.0), 3: (["cc-by-sa", "isc"], 1.0), 4: ([], 0.0)}


def test_join_equals_a_comparison_of_all_blocks(spark):
    """Made-up notices over few words, so that very many blocks come close to the threshold."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(14)]
    notices = [(f"n{i}", " ".join(rng.sample(words, rng.randint(5, 11))), "") for i in range(6)]
    texts = [" ".join(rng.choices(words + ["other", "more", "text"] * 3, k=rng.choice([0, 3, 12, 40, 90]))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.label, round(r.score, 6)) for r in notice_matches(docs, notices).collect()}
    want = set()
    for doc_id, text in enumerate(texts):
        own = re.findall(r"\w+", text)
        length, step = 15, 3
        for label, notice, _ in notices:
            tokens = set(notice.split())
            for start in range(0, max(len(own) - length, 0) + step, step):
                share = len(tokens & set(own[start:start + length + step])) / len(tokens)
                if own and share >= CONTAINMENT:
                    want.add((doc_id, label, round(share, 6)))
    assert got == want and len(want) > 20
