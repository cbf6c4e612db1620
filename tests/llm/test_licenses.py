"""Test licence detection on synthetic notices, and overlap suppression against brute force."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightloom.llm.license_signatures import SIGNATURES, Priority, Signature
from flightloom.llm.licenses import detect_licenses, scan_licenses
from flightloom.llm.queries import license_labels
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:

        @settings(
            max_examples=8,
            deadline=None,
            database=None,
            suppress_health_check=HealthCheck,
        )
        @given(st.from_regex(signature.pattern.replace("[^ ]", "x"), fullmatch=True))
        def assert_contains_keyword(match):
            assert set(match.split(" ")) & set(signature.keywords)

        assert_contains_keyword()


def test_labels_and_scores_license_notices(spark):
    cases = {
        "Released under the MIT License.": (["mit"], 0.85),
        "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2"], 1.0),
        "GNU Lesser General Public License, version 3": (["lgpl-3"], 0.85),
        "the GNU Affero General Public License": (["agpl"], 0.5),
        "CC BY-NC-SA 4.0; the code is Apache-2.0 licence": (
            ["apache-2", "cc-by-nc-sa"],
            0.85,
        ),
        "see https://creativecommons.org/licenses/by-nd/4.0/": (["cc-by-nd"], 1.0),
        "Creative Commons Attribution-NonCommercial 4.0": (["cc-by-nc"], 0.85),
        "GNU General Public License as published by the Free Software Foundation; either\n"
        " * version 2 of the License": (["gpl-2"], 0.95),
        "Tous droits réservés. ALL RIGHTS RESERVED": (["all-rights-reserved"], 0.85),
        "This is not licensed under the GNU General Public License version 3.": (
            [],
            0.0,
        ),
        "A GPL-compatible tool that is not in the public domain": ([], 0.0),
        "Er kam mit der Bahn. Submit license forms to Apache County.": ([], 0.0),
        **dict.fromkeys([*EDGE_CASE_TEXTS, generate_text(1, 500)], ([], 0.0)),
    }
    actual = scan_licenses(make_documents_df(spark, list(enumerate(cases)))).collect()
    assert [(row.labels, row.score) for row in sorted(actual)] == list(cases.values())


def test_overlap_suppression_matches_brute_force(spark):
    rng = random.Random(4)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    signatures = [
        Signature(
            str(i), (phrase[0],), phrase, Priority(rng.randint(1, 1 + len(phrase) // 2))
        )
        for i, phrase in enumerate(phrases)
    ]
    rows = [(doc_id, " ".join(rng.choices("abcd", k=30))) for doc_id in range(60)]
    expected = []
    for doc_id, text in rows:
        matches = [
            (match.start() // 2, (match.end() + 1) // 2, int(signature.priority), rule)
            for rule, signature in enumerate(signatures)
            for match in re.finditer(signature.pattern, text)
        ]
        for start, end, priority, rule in matches:
            overlaps_higher_priority = any(
                p > priority and s < end and start < e for s, e, p, _ in matches
            )
            is_contained = any(
                p == priority
                and s <= start
                and end <= e
                and (e - s > end - start or r < rule)
                for s, e, p, r in matches
            )
            expected.append(
                (
                    doc_id,
                    str(rule),
                    start,
                    end,
                    priority,
                    overlaps_higher_priority or is_contained,
                )
            )
    assert_same_rows(
        detect_licenses(make_documents_df(spark, rows), signatures), expected
    )


def test_counts_all_base_phrase_matches_without_suppression(spark, tmp_path, capsys):
    rows = [
        (1, "CC BY-NC-SA 4.0, or_under the\nMIT license; cc by nc"),
        (2, "Apache License, Version 2.0 and apache license version 20, écc by nc"),
        (2, None),
        (None, "word " * 100_000 + "cc by nc " * 5000),
    ]
    make_documents_df(spark, rows + rows[:1]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = license_labels(spark, str(tmp_path))
    assert_same_rows(
        actual,
        [
            (1, 14, 3, 0, 11, "cc-by-nc,mit", "cc-by-nc,cc-by-nc-sa,mit", 0.85),
            (2, 13, 1, 0, 0, "apache-2", "apache,apache-2", 0.85),
            (2, 0, 0, None, None, "", "", 0.0),
            (None, 115_000, 5000, 100_000, 114_997, "cc-by-nc", "cc-by-nc", 0.85),
        ],
    )
    actual.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
