import random
import re

from skerry.llm.corpus import SCHEMAS
from skerry.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
    find_unmatchable_items,
)
from skerry.llm.queries import contamination_report
from tests.llm.corpora import (
    EDGE_CASE_RECORDS,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    load_sample_records,
    with_conflicting_columns,
)
from tests.support import sort_nulls_first, rows, sample_dir, table

# Synthetic benchmark items for these tests.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the old market every morning and buys {} ripe pears there. On the way home {} meets {} near "
    "the river and gives away half of them. How far has {} walked by the time the church bell rings?"
)
BENCHMARK_QUESTION = QUESTION_TEMPLATE.format("Tom", 5, "km", 12, "Tom", "Ann", "Tom")
SHORT_QUESTION = "Which große river flows through the capital?"


def make_benchmark_df(spark, records):
    return table(spark, SCHEMAS["benchmark"], records)


def test_sample_corpus_matches_brute_force_substring_search(spark):
    def normalize(text):
        return " " + " ".join(re.findall(r"\w+", text.casefold())) + " "

    items = [
        normalize(text)
        for _, text in load_sample_records("benchmark", ("item_id", "text"))
    ]
    match_counts = [
        (doc_id, sum(map(normalize(text).__contains__, items)))
        for doc_id, text in load_sample_records()
    ]
    actual = rows(
        contamination_report(spark, sample_dir("sf0.01")),
        "doc_id",
        "n_items",
        "contaminated",
    )
    assert actual == sorted(
        (doc_id, count, count > 0) for doc_id, count in match_counts
    )
    assert any(count for _, count in match_counts)


def test_detects_variants_only_when_substitutions_are_consistent(spark):
    variant = QUESTION_TEMPLATE.format(
        "Maria", "3.5", "miles", "forty", "Maria", "Olaf", "Maria"
    )
    texts_by_case = {
        "verbatim": f"as it says {BENCHMARK_QUESTION} and so on",
        "varied": variant,
        "twice": variant
        + " "
        + QUESTION_TEMPLATE.format("Ida", 7, "m", 7, "Ida", "Per", "Ida"),
        "upper case": BENCHMARK_QUESTION.upper().replace(" ", " | "),
        "word added": BENCHMARK_QUESTION.replace("ripe", "ripe green"),
        "excerpt": " ".join(BENCHMARK_QUESTION.split()[4:18]),
        "short item": f"so: {SHORT_QUESTION.upper()}",
        "other people": QUESTION_TEMPLATE.format(
            "Ida", 5, "km", 12, "Per", "Ida", "Liv"
        ),
        "other people, word added": QUESTION_TEMPLATE.format(
            "Ida", 5, "km", 12, "Per", "Ida", "Liv"
        ).replace("ripe", "ripe red"),
        "longer values": QUESTION_TEMPLATE.format(
            "Jo Li", "twenty-five", "km", "two hundred", "Jo Li", "Mary McKay", "Jo Li"
        ),
        "one phrase": " ".join(BENCHMARK_QUESTION.split()[4:14]),
        "first half": " ".join(SHORT_QUESTION.split()[:4]),
        "second half": " ".join(SHORT_QUESTION.split()[4:]),
    }
    leaks_df = find_leaks(
        make_corpus(spark, enumerate(texts_by_case.values())).coalesce(1),
        make_benchmark_df(spark, [(1, BENCHMARK_QUESTION), (2, SHORT_QUESTION)]),
    )
    actual = rows(
        leaks_df,
        "doc.doc_id",
        "item_id",
        "first_word",
        "matched_words",
        "reparameterised",
    )
    assert {list(texts_by_case)[row[0]]: row[1:] for row in actual} == {
        "verbatim": (1, 3, 44, False),
        "varied": (1, 0, 44, True),
        "longer values": (1, 0, 44, True),
        "twice": (1, 0, 44, True),
        "upper case": (1, 0, 44, False),
        "word added": (1, 0, 44, False),
        "excerpt": (1, 0, 14, False),
        "short item": (2, 1, 7, False),
    }


def test_detects_verbatim_numeric_cjk_and_short_items(spark):
    items = [
        "Find the median of 3, 7, 12, 18, 21, 25, 30, 34, 41, 47 and 52",
        "17 + 4 + 93 + 250 + 8 + 61 + 12 + 700 + 35 + 2 = ?",
        "小明有五个苹果，妈妈又给了他三个，请问小明现在一共有多少个苹果？",
        "Define mitochondrial oxidative phosphorylation",
        "Alan Mathison Turing",
        "photosynthesis",
    ]
    verbatim_texts = [f"Exercise {item}然后 Ada" for item in items]
    clean_texts = [
        "5 9 11 14 22 26 31 35 42 48 53 60 61 62",
        "Define cellular oxidative phosphorylation",
        "妈妈又给了他三个",
    ]
    variant = "Find the median of 4, 8, 13, 19, 22, 26, 31, 35, 42, 48 and 53"
    leaks_df = find_leaks(
        make_corpus(spark, enumerate([*verbatim_texts, *clean_texts, variant])),
        make_benchmark_df(spark, enumerate(items)),
    )
    actual = rows(leaks_df, "doc.doc_id", "item_id", "coverage", "reparameterised")
    assert actual == [*((n, n, 1.0, False) for n in range(5)), (9, 0, 1.0, True)]


def test_generated_variants_match_regex_reference(spark):
    templates = [
        "{A} has {x} apples and {B} gives him {y} more. How many apples does {A} have now?",
        "A train covers {x} {u} while {A} covers {y} {u} on foot. How much further than {A} does it get?",
        "{A} pays {x} for {y} tickets and {B} pays the rest. What share of the price does {B} pay?",
        "Add {x} and {y} and {z} and {x} and {y} and {z} and {x} and {y} and then double it.",
    ]
    names = [
        "Bob",
        "Eve",
        "John Smith",
        "Mary Jones",
        "Anne-Marie",
        "Åse Øvre Lie",
        "McKay",
    ]
    numbers = [
        "7",
        "1,250",
        "3.5",
        "nine",
        "twenty-five",
        "thirty-two",
        "two hundred",
        "4 million",
    ]
    slot_values = {
        "A": names,
        "B": names,
        "x": numbers,
        "y": numbers,
        "z": numbers,
        "u": ["km", "miles", "m"],
    }

    def build_regex(template):
        parts = re.split(r"\{(\w)\}", template)
        for n, slot in list(enumerate(parts))[1::2]:
            is_first_occurrence = (
                slot not in re.findall(r"\{(\w)\}", template)[: n // 2]
            )
            parts[n] = (
                f"(?P<{slot}>{'|'.join(map(re.escape, slot_values[slot]))})"
                if is_first_occurrence
                else f"(?P={slot})"
            )
        return "".join(
            part if n % 2 else re.escape(part) for n, part in enumerate(parts)
        )

    rng, texts = random.Random(10), []
    for n in range(400):
        substitutions = dict(
            zip(
                "ABxyzu",
                [
                    *rng.sample(names, 2),
                    *rng.sample(numbers, 3),
                    rng.choice(slot_values["u"]),
                ],
            )
        )
        words = rng.choice(templates).format(**substitutions).split()
        texts.append(
            f"{generate_text(n, 20)} {' '.join(words if n % 4 else rng.sample(words, len(words)))} {generate_text(-n, 20)}"
        )
    items = [
        template.format(A="Tom", B="Ann", x=5, y=3, z=8, u="km")
        for template in templates
    ]
    actual = set(
        rows(
            find_leaks(
                make_corpus(spark, enumerate(texts)),
                make_benchmark_df(spark, enumerate(items)),
            ),
            "doc.doc_id",
            "item_id",
        )
    )
    patterns = list(enumerate(map(build_regex, templates)))
    expected = {
        (n, item_id)
        for n, text in enumerate(texts)
        for item_id, regex in patterns
        if re.search(regex, text)
    }
    assert len(expected) == 300 and actual == expected


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    contaminated_records = [
        (None, BENCHMARK_QUESTION),
        (4, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (9, BENCHMARK_QUESTION),
        (10, generate_text(6, 50_000) + BENCHMARK_QUESTION),
    ]
    items = [
        (None, BENCHMARK_QUESTION),
        (None, BENCHMARK_QUESTION),
        (1, None),
        (1, ""),
        (2, "word"),
        (3, "1 2 3 4 5 6 7 8 9"),
    ]
    docs_df = make_edge_case_corpus(spark, contaminated_records)
    items = with_conflicting_columns(make_benchmark_df(spark, items))
    clean_records = [record for record in EDGE_CASE_RECORDS if record[1] != "word"]
    expected = [(doc_id, False, 0) for doc_id, _ in clean_records] + [
        (doc_id, True, 1) for doc_id, _ in contaminated_records
    ]
    expected.append((2**62, True, 1))
    assert rows(find_unmatchable_items(items)) == [(1, "")]
    assert rows(
        flag_contamination(docs_df, items), "doc_id", "contaminated", "n_items"
    ) == sort_nulls_first(expected)
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.dtypes == docs_df.dtypes
    assert rows(clean_df, "doc_id", "text", "doc") == sort_nulls_first(
        (*record, "mine") for record in clean_records
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            flag_contamination(
                make_corpus(spark, []),
                make_benchmark_df(spark, [(1, BENCHMARK_QUESTION)]),
            )
        )
        == []
    )
    assert rows(
        flag_contamination(
            make_corpus(spark, [(1, BENCHMARK_QUESTION)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, 0, 0.0, False)]
