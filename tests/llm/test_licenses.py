"""Compare licence scan results with Dice coefficients computed in plain Python."""

import random
import re
from itertools import groupby, pairwise

from productlake.llm.license_templates import get_builtin_templates
from productlake.llm.licenses import scan_licenses
from tests.llm.made_up import documents, generate_words
from tests.support.compare import assert_rows_equal, get_physical_plan


def bigrams(text):
    return list(pairwise(re.findall(r"\w+", text)))


def dice(first, second):
    a, b = set(bigrams(first)), set(bigrams(second))
    return 2 * len(a & b) / (len(a) + len(b))


def candidate_passages(text, template_bigrams):
    """Return the full text, each run of consecutive licence-like segments, and each run's paragraphs and segments."""

    def is_license_like(segment):
        return sum(
            bigram in template_bigrams for bigram in bigrams(segment)
        ) >= 0.4 * len(bigrams(segment))

    runs = [
        "\n".join(run)
        for is_match, run in groupby(re.split(r"\n|\. (?=\S)", text), is_license_like)
        if is_match
    ]
    return {
        text,
        *runs,
        *(
            part
            for run in runs
            for separator in ("\n\n", "\n")
            for part in run.split(separator)
        ),
    }


def test_matches_brute_force_on_large_template_catalogue(spark):
    rng = random.Random(1)
    lines_by_license = {
        f"L{n:03}": [
            " ".join(generate_words(f"{n}/{line}", 12)) for line in range(1 + n % 8)
        ]
        for n in range(400)
    }
    templates = {name: "\n".join(lines) for name, lines in lines_by_license.items()}
    license_by_bigram = {
        bigram: name
        for name, template in templates.items()
        for bigram in bigrams(template)
    }

    def generate_noisy_license():
        lines = [
            line
            for line in rng.choice(list(lines_by_license.values()))
            if rng.random() < 0.9
        ]
        lines.insert(
            rng.randint(0, 3 * len(lines)),
            " ".join(generate_words(rng.random(), rng.choice([0, 3, 30]))),
        )
        return rng.choice(["\n", "\n\n", ". "]).join(lines)

    texts = [
        rng.choice(["\n", "\n\n"]).join(
            generate_noisy_license() for _ in range(rng.randint(1, 4))
        )
        for _ in range(150)
    ]
    expected = []
    for n, text in enumerate(texts):
        candidates = {
            (passage, license_by_bigram[bigram])
            for passage in candidate_passages(text, license_by_bigram)
            for bigram in bigrams(passage)
            if bigram in license_by_bigram
        }
        expected.append(
            (
                n,
                sorted(
                    {
                        name
                        for passage, name in candidates
                        if dice(passage, templates[name]) >= 0.8
                    }
                ),
            )
        )
    assert {0, 1, 2, 3} <= {len(names) for _, names in expected}
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), list(templates.items())
    )
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)


def test_size_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    words = generate_words(0, 120)
    templates = [
        (f"L{length:03}", " ".join(words[:length])) for length in (4, 9, 20, 45, 100)
    ]
    prefixes = [words[: rng.randint(2, 120)] for _ in range(150)]
    texts = [
        " ".join(word if rng.random() < 0.95 else "other" for word in prefix)
        for prefix in prefixes
    ]
    best_matches = [
        min((-dice(text, template), name) for name, template in templates)
        for text in texts
    ]
    expected = [
        (n, name, -score) if -score >= 0.8 else (n, None, None)
        for n, (score, name) in enumerate(best_matches)
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)), templates)
    assert 30 < sum(name is not None for _, name, _ in expected) < 120
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_detects_embedded_licenses_and_handles_null_empty_and_duplicate_rows(spark):
    full_texts = {
        name: text
        for name, text, _ in sorted(
            get_builtin_templates(), key=lambda template: len(template[1])
        )
    }
    filler, header = " ".join(generate_words(1, 30_000)), "\n".join(
        f"# {line}" for line in full_texts["Apache-2.0"].splitlines()
    )
    cases = [
        (
            f"{filler}\n\nCopyright (c) 2020 Example Ltd\n\n{full_texts['MIT']}\n{filler}",
            ["MIT"],
        ),
        (full_texts["BSD-2-Clause"].upper(), ["BSD-2-Clause"]),
        (
            full_texts["BSD-3-Clause"]
            .replace("the copyright holder", "Example Ltd")
            .replace("\n", "\r\n"),
            ["BSD-3-Clause"],
        ),
        (f"{header}\nimport os\nprint(os.name)", ["Apache-2.0"]),
        (full_texts["GPL-2.0"], ["GPL-2.0"]),
        (
            f"{filler}. This project is licensed under the MIT Licence. Enjoy it",
            ["MIT"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\nsome words here\nAll rights reserved.",
            ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("He lost his license under the terms of the court's ruling.", []),
        ("", []),
        (None, []),
    ]
    rows = [(n or None, text) for n, (text, _) in enumerate(cases)]
    result_df = scan_licenses(documents(spark, [*rows, rows[1]])).select(
        "doc_id", "license", "licenses"
    )
    assert_rows_equal(
        result_df,
        [
            (n or None, next(iter(names), None), names)
            for n, (_, names) in enumerate(cases)
        ],
    )


def test_prefers_full_license_over_notice_and_requires_matching_name_and_version(spark):
    full_texts = {
        name: text
        for name, text, _ in sorted(
            get_builtin_templates(), key=lambda template: len(template.text)
        )
    }
    cases = [
        (
            f"Copyright (c) The Example Regents.\nAll rights reserved.\n\n{full_texts['BSD-3-Clause']}",
            "BSD-3-Clause",
        ),
        ("Licensed under the GNU General Public License, version 1.", "GPL-1.0"),
        ("Licensed under the GNU General Public License, version 7.", None),
        ("This work is licensed under the Apache License, Version 1.1.", None),
        *(
            (full_texts[name], name)
            for name in (
                "CC0-1.0",
                "GPL-1.0",
                "LGPL-2.0",
                "LGPL-2.1",
                "LGPL-3.0",
                "MPL-1.1",
            )
        ),
    ]
    result_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        [(n, name) for n, (_, name) in enumerate(cases)],
    )


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, []), [("X", "some words")]).isEmpty()
    assert_rows_equal(
        scan_licenses(documents(spark, [(1, "some words")]), []),
        [(1, None, None, None, [])],
    )
