"""Tests for license template matching. The copyright holders in these notices are fictional."""

import random
import re

import pytest

from fleetlake.llm.jobs import license_findings
from fleetlake.llm.licenses import Automaton, tokenize_license_text
from tests.llm.corpus import collect_by_doc_id, data_folder, make_document_table

BSD = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 *  1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *     following disclaimer.
 *  (ii) Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *     following disclaimer in the documentation and/or other materials provided with the distribution.
 *  {}
 * This software is provided by Example Widgets Ltd. ``as is'' and any express or implied warranties, including
"""
NO_ENDORSEMENT = """- Neither the name of {} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
GNU = """Widget is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License version 2.1 as published by the Free Software Foundation."""


def test_license_match_requires_all_mandatory_words(spark, tmp_path):
    cases = {
        BSD.format(""): "bsd-2-clause",
        BSD.format(NO_ENDORSEMENT.format("Example Widgets")): "bsd-3-clause",
        BSD.format(NO_ENDORSEMENT.format("")): "",
        BSD.format(NO_ENDORSEMENT.format("very " * 40)): "",
        BSD.format("3. Commercial use is forbidden."): "",
        BSD.format("").replace("are permitted", "are not permitted"): "",
        GNU: "gpl,lgpl",
        "// SPDX-License-Identifier: Apache-2.0": "apache",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc",
        "a Creative Commons Attribution-NonCommercial-Share Alike 3.0 work": "cc-by-nc-sa",
        "The MIT License": "mit",
        "submit license; cc by Friday": "",
        None: "",
    }
    findings_df = license_findings(
        spark, data_folder(tmp_path, documents=make_document_table(list(cases)))
    )
    scores = collect_by_doc_id(findings_df, "score")
    assert collect_by_doc_id(findings_df, "labels") == list(cases.values())
    assert [score > 0 for score in scores] == list(
        map(bool, cases.values())
    ) and scores[-3] < 0.5 < scores[0] <= 1


def random_template(rng, depth=0):
    """Return random template markup and an equivalent regex over space-terminated words."""
    markup, pattern = "", ""
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice(
            ["word", "word", "choice", "gap", "optional"][: 5 - (depth > 1)]
        )
        word = rng.choice("abc")
        if kind == "word":
            markup = f"{markup} {word} "
            pattern = f"{pattern}{word} "
        elif kind == "choice":
            markup = f'{markup}<<var;name="x";match="a|a {word}|b c">>'
            pattern = f"{pattern}(?:a |a {word} |b c )"
        elif kind == "gap":
            min_gap = rng.randint(0, 1)
            markup = f'{markup}<<var;name="x";match=".{{{min_gap},3}}">>'
            pattern = f"{pattern}(?:. ){{{min_gap},2}}"
        else:
            inner_markup, inner_pattern = random_template(rng, depth + 1)
            markup += f"<<beginOptional>>{inner_markup}<<endOptional>>"
            pattern += f"(?:{inner_pattern})?"
    return markup, pattern


def test_automaton_matches_equivalent_regex():
    rng, n_accepted = random.Random(3), 0
    for _ in range(400):
        markup, pattern = random_template(rng)
        automaton, regex = Automaton(f"a {markup} c"), re.compile(f"a {pattern}c ")
        for _ in range(30):
            text = "".join(
                f"{word} " for word in rng.choices("abcd", k=rng.randrange(10))
            )
            matches = list(automaton.matches(tokenize_license_text(text)))
            assert bool(matches) == bool(regex.search(text))
            assert all(
                regex.fullmatch(text[2 * start : 2 * end]) for start, end, _ in matches
            )
            n_accepted += bool(matches)
    assert n_accepted > 500


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;match=".{0,5}">> a',
        'a <<var;match="b+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)
