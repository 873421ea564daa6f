"""Which account codes belong to one person, spelling errors included.

Two names within two edits of each other share a text that remains when up to two characters are
dropped from each. So every name is filed under all such remainders, and what was dropped where
tells which names of one remainder are near enough:

* a name that is the remainder itself is near all others there (up to two insertions);
* names with one dropped character are near each other (an insertion and a deletion);
* so are names with dropped characters in the same two places (two replacements);
* and a name with one dropped character is near those that dropped one in that place and another
  elsewhere (a replacement and an insertion).

In each of these cases one name of the remainder is near all others, so linking them to it replaces
all comparisons of pairs. A remainder holds few names whatever the table's size: only so many
texts are two insertions away from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.linking import linked_groups, star_links

NAME_PARTS = ("first_name", "surname1", "surname2")


def plain_name(*parts: str) -> Column:
    """The parts of a name joined by single spaces, in lower case; NULL when nothing is left."""
    joined = F.lower(F.concat_ws(" ", *parts))
    return F.nullif(F.trim(F.regexp_replace(joined, " +", " ")), F.lit(""))


def _remainders(name: Column) -> Column:
    """What is left of a name without none, one or two characters: ``rest``, how many were
    ``dropped``, and after how many characters of ``rest`` each of them stood."""

    def without(i: Column, j: Column) -> Column:
        rest = F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, j - i - 1), F.substr(name, j + 1))
        one = i == j
        return F.struct(
            F.when(one, F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))).otherwise(rest).alias("rest"),
            F.when(one, 1).otherwise(2).alias("dropped"),
            (i - 1).alias("place"),
            F.when(one, i - 1).otherwise(j - 2).alias("place2"),
        )

    size = F.length(name)
    whole = F.struct(name.alias("rest"), F.lit(0).alias("dropped"), F.lit(0).alias("place"), F.lit(0).alias("place2"))
    fewer = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j))
    )
    return F.concat(F.array(whole), F.flatten(fewer))


def near_name_links(names: DataFrame, group: str, name: str, node: str) -> DataFrame:
    """Links (node, other) that join all rows of one ``group`` whose names are at most two edits
    (characters inserted, deleted or replaced) apart, directly or through others.

    ``names`` holds each name of a group once. A name of n characters makes about n * n / 2 rows.
    """
    rows = names.select(F.col(node).alias("node"), F.col(group).alias("group"), F.explode(_remainders(F.col(name))).alias("r"))
    rows = rows.select("node", "group", "r.*")
    shared = Window.partitionBy("group", "rest")
    rows = rows.withColumn("_least", F.min("node").over(shared)).withColumn("_most", F.max("node").over(shared))
    rows = rows.where("_least <> _most")

    def case(kind: str, near_all: bool, *places: str) -> Column:
        """One way to be near; ``near_all``: whether this name is near all others of the case."""
        both = [F.col(x) for x in places] + [F.lit(-1)] * (2 - len(places))
        return F.struct(F.lit(kind).alias("kind"), *[x.alias(f"at{i}") for i, x in enumerate(both)], F.lit(near_all).alias("near_all"))

    cases = (
        F.when(F.col("dropped") == 0, F.array(case("inserted", True)))
        .when(F.col("dropped") == 1, F.array(case("inserted", False), case("moved", True), case("replaced", True, "place")))
        .otherwise(
            F.array(
                case("inserted", False), case("both replaced", True, "place", "place2"),
                case("replaced", False, "place"), case("replaced", False, "place2"),
            )
        )
    )
    told = rows.select("node", "group", "rest", F.explode(cases).alias("c")).select("node", "group", "rest", "c.*")
    centre = F.min(F.when(F.col("near_all"), F.col("node"))).over(Window.partitionBy("group", "rest", "kind", "at0", "at1"))
    return told.select("node", centre.alias("other")).where("node <> other").distinct()


def holder_identities(holders: DataFrame) -> DataFrame:
    """One row for each account code: the smallest code of its person and the person's number of codes.

    Rows belong to one person if they share the code, a national id, or a birth date together with
    names at most two edits apart; such links carry on. Rows without a code are left out.
    """
    rows = holders.where("customer_code is not null").select(
        "customer_code", F.nullif("national_id", F.lit("")).alias("national_id"), "birth_date",
        plain_name(*NAME_PARTS).alias("name"),
    )
    named = rows.where("birth_date is not null and name is not null")
    spellings = named.groupBy("birth_date", "name").agg(F.min("customer_code").alias("code"))
    links = star_links(rows, ["national_id"], "customer_code")
    links = links.unionAll(star_links(named, ["birth_date", "name"], "customer_code"))
    links = links.unionAll(near_name_links(spellings, "birth_date", "name", "code"))
    # A code without a link is a person of its own.
    codes = rows.select("customer_code").distinct()
    persons = codes.join(linked_groups(links).withColumnRenamed("node", "customer_code"), "customer_code", "left")
    persons = persons.select("customer_code", F.coalesce("first", "customer_code").alias("person_code"))
    sizes = persons.groupBy("person_code").agg(F.count("*").alias("codes"))
    return persons.join(sizes, "person_code").select("customer_code", "person_code", "codes")
