import random
import re

from skerry.llm.license_templates import LICENSE_NOTICES, TEMPLATES, LicenseTemplate
from skerry.llm.licenses import find_license_spans, scan_licenses
from skerry.llm.queries import license_report
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    load_sample_records,
)
from tests.support import sort_nulls_first, rows, sample_dir

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
LICENSE_PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}
MIT_NOTICE = LICENSE_NOTICES[0].text


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def lcs_length(left, right):
    """Return the length of the longest common subsequence."""
    curr_row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, curr_row = curr_row, [0]
        for n, right_word in enumerate(right):
            curr_row.append(
                prev_row[n] + 1
                if left_word == right_word
                else max(prev_row[n + 1], curr_row[n])
            )
    return curr_row[-1]


def reference_license_scan(records):
    for doc_id, text in records:
        words = split_words(text)
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in LICENSE_PHRASES.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
        yield doc_id, len(words), len(matches), first, last, ",".join(
            sorted({label for _, label in matches})
        )


def test_sample_corpus_matches_reference_scan(spark):
    report_df = license_report(spark, sample_dir("sf0.01"))
    actual = rows(report_df, *BASE_COLUMNS, "labels")
    assert [row[:-1] for row in actual] == sort_nulls_first(
        reference_license_scan(load_sample_records())
    )
    assert {"mit", "apache", "gpl", "cc-by-nc", "all-rights-reserved"} < {
        row[-1] for row in actual
    }
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_edge_case_rows_adjacent_phrases_and_near_matches(spark):
    extra_records = [
        (10, "MIT License mit-license,MIT_LICENSE"),
        (10, "general public"),
        (None, "the apache\nlicense and a General Public License"),
        (11, "mit licenses, summit license, mİt license, mit license"),
        (12, "apache license"),
        (12, "apache license"),
        (13, "general public license " * 3000),
    ]
    actual = rows(
        scan_licenses(make_edge_case_corpus(spark, extra_records)),
        *BASE_COLUMNS,
        "score",
    )
    assert [row[:-1] for row in actual] == sort_nulls_first(
        reference_license_scan(EDGE_CASE_RECORDS + extra_records)
    )
    assert all(score == (n_base > 0) for _, _, n_base, *_, score in actual)


def test_matches_edited_notice_across_diagonals_but_not_reordered_notice(spark):
    words = MIT_NOTICE.split()
    records = [
        (1, f"one two {MIT_NOTICE} {MIT_NOTICE}"),
        (2, " ".join([*words[:9], "kind", "and", "honest", *words[9:19], *words[20:]])),
        (3, " ".join([*words[18:], *words[9:18], *words[:9]])),
        (4, " ".join([*words[:14], generate_text(1, 40), *words[14:]])),
    ]
    spans = rows(
        find_license_spans(make_corpus(spark, records)),
        "doc.doc_id",
        "label",
        "start_word",
        "end_word",
        "score",
    )
    assert spans == [
        (1, "mit", 2, 31, 1.0),
        (1, "mit", 31, 60, 1.0),
        (2, "mit", 0, 31, 28 / 31),
    ]


def test_exact_matches_agree_with_sliding_window_search_for_all_templates(spark):
    rng = random.Random(1)
    records = [
        (
            n,
            f"{generate_text(n, 50)} {template.text.upper()} {generate_text(-n, 90)} {rng.choice(TEMPLATES).text}",
        )
        for n, template in enumerate(TEMPLATES)
    ]
    tokenized_templates = [split_words(template.text) for template in TEMPLATES]
    expected = [
        (doc_id, template_index, start, start + len(template_words))
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in records)
        for template_index, template_words in enumerate(tokenized_templates)
        for start in range(len(words))
        if words[start : start + len(template_words)] == template_words
    ]
    exact_matches_df = find_license_spans(make_corpus(spark, records)).where(
        "score = 1"
    )
    assert (
        rows(exact_matches_df, "doc.doc_id", "template", "start_word", "end_word")
        == expected
    )


def test_edited_notice_is_scored_by_longest_common_subsequence(spark):
    rng, records, expected = random.Random(2), [], []
    for doc_id, notice in enumerate(LICENSE_NOTICES * 10):
        notice_words = split_words(notice.text)
        position, (n_deleted, n_inserted) = rng.randrange(
            4, len(notice_words) - 5
        ), rng.choices(range(3), k=2)
        edited_words = [
            *notice_words[:position],
            *[b"other"] * n_inserted,
            *notice_words[position + n_deleted :],
        ]
        records.append((doc_id, b" ".join(edited_words).decode()))
        if (
            score := lcs_length(notice_words, edited_words)
            / max(len(notice_words), len(edited_words))
        ) >= notice.min_score:
            expected.append((doc_id, 0, len(edited_words), score))
    spans_df = find_license_spans(make_corpus(spark, records), LICENSE_NOTICES).where(
        f"template = doc.doc_id % {len(LICENSE_NOTICES)}"
    )
    assert rows(spans_df, "doc.doc_id", "start_word", "end_word", "score") == expected


def test_supports_custom_templates_with_one_or_zero_words(spark):
    templates = [LicenseTemplate("wtf", "WTFPL"), LicenseTemplate("nothing", "...")]
    result_df = scan_licenses(
        make_corpus(spark, [(1, "under the wtfpl."), (2, "mit license")]), templates
    )
    assert rows(result_df, "doc_id", "n_base", "labels") == [(1, 0, "wtf"), (2, 0, "")]


def test_handles_empty_input(spark):
    assert rows(scan_licenses(make_corpus(spark, []))) == []
