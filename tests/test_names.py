"""Similar names against a comparison of all pairs. The names are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.plans import accounts, names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(counts: dict[str, int]) -> set[tuple]:
    known = sorted(counts)
    return {(a, b, d, counts[a], counts[b]) for i, a in enumerate(known) for b in known[i + 1:]
            if abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2}


def test_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(5)
    made = {"a", "b", "ab", "ba", "abc", "\U0001f600x", "é"}
    for length in (3, 6, 12, 38, 39, 40, 41, 42, 43, 90):
        for _ in range(4):
            name = [rng.choice("abcd") for _ in range(length)]
            made.add("".join(name))
            for _ in range(8):
                other = name.copy()
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(other))
                    other[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
                    other = other or ["q"]
                made.add("".join(other))
    counts = {name: i + 1 for i, name in enumerate(sorted(made - {""}))}
    table = spark.createDataFrame(list(counts.items()), "name string, n_accounts long")
    got = [tuple(r) for r in names.similar_names(table).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_pairs(counts)


def test_names_of_current_accounts(spark, sf001):
    current = accounts.account_state_merge(spark, sf001)
    counts = {r.name: r.n_accounts for r in names.name_counts(current).collect()}
    assert sum(counts.values()) == current.where(F.trim("display_name") != "").count()
    assert {tuple(r) for r in names.account_name_matches(spark, sf001).collect()} == plain_pairs(counts)


def test_spelling_of_spaces_case_and_accents_is_ignored(spark):
    rows = [("Ana  Müller",), ("ana müller ",), (" ANA MÜLLER",), (None,), (" ",)]
    got = names.name_counts(spark.createDataFrame(rows, "display_name string")).collect()
    assert [tuple(r) for r in got] == [("ana müller", 3)]
