"""Codes of one person against comparing all pairs of names. All names are made up for the tests."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest

from tessera.operators.identities import holder_identities
from tessera.operators.linking import linked_groups
from tessera.sources.tables import HOLDER_SCHEMA, read_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def persons_by_pairs(rows) -> set[tuple[str, str, int]]:
    """The result by comparing every pair of rows."""
    person = {r.customer_code: r.customer_code for r in rows}

    def join(a, b):
        first, second = sorted((person[a], person[b]))
        for code in [c for c, p in person.items() if p == second]:
            person[code] = first

    told = [(r, re.sub(" +", " ", " ".join(x or "" for x in (r.first_name, r.surname1, r.surname2)).lower()).strip(" ")) for r in rows]
    for i, (a, name) in enumerate(told):
        for b, other in told[:i]:
            same_id = a.national_id and a.national_id == b.national_id
            near = a.birth_date and a.birth_date == b.birth_date and name and other and abs(len(name) - len(other)) <= 2
            if person[a.customer_code] != person[b.customer_code] and (same_id or (near and edits(name, other) <= 2)):
                join(a.customer_code, b.customer_code)
    sizes = [*person.values()]
    return {(code, first, sizes.count(first)) for code, first in person.items()}


def test_the_given_holders(spark, any_tables_dir):
    holders = read_table(spark, any_tables_dir, "account_holders")
    assert {tuple(r) for r in holder_identities(holders).collect()} == persons_by_pairs(holders.collect())


@pytest.mark.parametrize("letters,longest,count", [("ab ", 7, 60), ("abcdef ", 9, 250)])
def test_short_names_on_few_birth_dates(spark, letters, longest, count):
    rng = random.Random(count)
    rows = []
    for i in range(count):
        name = "".join(rng.choice(letters) for _ in range(rng.randint(0, longest)))
        rows.append((f"{i:04d}", name, rng.choice([None, "", "É"]), None, None, date(1990, 1, 1 + i % 3), None))
    holders = spark.createDataFrame(rows, HOLDER_SCHEMA)
    assert {tuple(r) for r in holder_identities(holders).collect()} == persons_by_pairs(holders.collect())


def test_misspelt_names_of_one_family(spark):
    born = date(1970, 5, 5)
    rows = [
        ("B1", " José  Luis", "García", "de la Peña", None, born, "X1"),
        ("A1", "JOSE LUIS", "García", "de la Peña", None, born, None),  # an accent
        ("A2", "José Luis", "Garciá", "de la Peña", None, born, None),  # two accents
        ("C1", "Jsé Luis", "Garcíaa", "de la Peña", None, born, None),  # one letter lost, one twice
        ("D1", "Ana", "García", "de la Peña", None, born, None),  # another person of the family
        ("D2", "Ana", "García", "de la Peña", None, date(1971, 5, 5), None),  # born another day
        ("D3", "Eva", "Ruiz", None, None, None, "X1"),  # another name under the id
        ("D3", None, None, None, None, born, ""),
        ("E1", None, None, None, None, born, ""),  # neither id nor name
        (None, "Ana", "García", "de la Peña", None, born, "X1"),
    ]
    found = {r.customer_code: (r.person_code, r.codes) for r in holder_identities(spark.createDataFrame(rows, HOLDER_SCHEMA)).collect()}
    one = ("A1", 5)
    assert found == {"B1": one, "A1": one, "A2": one, "C1": one, "D3": one, "D1": ("D1", 1), "D2": ("D2", 1), "E1": ("E1", 1)}


def test_a_common_surname_gives_no_pairs(spark):
    """Rows between the steps grow with the number of names, not with its square."""
    from pyspark.sql import functions as F

    from tessera.operators.identities import near_name_links

    rng = random.Random(4)
    names = {"".join(rng.choice("abcdefghij") for _ in range(8)) + " garcia garcia" for _ in range(2000)}
    table = spark.createDataFrame([(f"{i:05d}", x, 1) for i, x in enumerate(sorted(names))], "code string, name string, born int")
    assert near_name_links(table, "born", "name", "code").count() < 100
    same = table.limit(300).withColumn("name", F.concat(F.lit("maria garcia "), F.substring("name", 1, 2)))
    same = same.groupBy("name", "born").agg(F.min("code").alias("code"))
    assert near_name_links(same, "born", "name", "code").count() <= 4 * same.count()


def test_links_carry_on(spark, shuffle_joins):
    links = [(f"{i:03d}", f"{i + 1:03d}") for i in range(60)] + [("900", f"9{i:02d}") for i in range(1, 90)] + [("x", "x")]
    found = dict(linked_groups(spark.createDataFrame(links, "node string, other string")).collect())
    assert found == {f"{i:03d}": "000" for i in range(61)} | {f"9{i:02d}": "900" for i in range(90)}
    assert linked_groups(spark.createDataFrame([], "node string, other string")).count() == 0
