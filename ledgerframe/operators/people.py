"""People who are registered under several member guids, with names spelled a little differently.

Names that differ in few characters share a piece. If the longer one is cut into one piece more than the
differences allowed, a piece stays whole and occurs in the other name, at about the same place. So only names
that share a birth date and such a piece are compared, and no pair that is alike is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import components

# Characters of the longer name for each difference allowed.
SHARE = 5
# Pieces multiply with the length. Longer names are rare, and are compared by birth date alone.
LONG = 60


def cuts(length: int) -> list[tuple[int, int]]:
    """Start and size of each piece of a name; the last pieces take what does not divide."""
    n = length // SHARE + 1
    size, more = divmod(length, n)
    sizes = [size + (i >= n - more) for i in range(n)]
    return [(sum(sizes[:i]), s) for i, s in enumerate(sizes)]


def own_pieces(name: str) -> list[str]:
    return [f"{len(name)}:{i}:{name[at:at + size]}" for i, (at, size) in enumerate(cuts(len(name)))]


def possible_pieces(name: str) -> set[str]:
    """All pieces that a name at least as long and alike can share with this one."""
    found, length = set(), len(name)
    while length - len(name) <= length // SHARE:
        for i, (at, size) in enumerate(cuts(length)):
            # Differences before the piece move it, and so do those behind it.
            before, behind, shorter = i, length // SHARE - i, len(name) - length
            for start in range(max(0, at - before, at + shorter - behind),
                               min(len(name) - size, at + before, at + shorter + behind) + 1):
                found.add(f"{length}:{i}:{name[start:start + size]}")
        length += 1
    return found


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(own=[own_pieces(n) for n in batch["name"]],
                           possible=[list(possible_pieces(n)) for n in batch["name"]])


def duplicate_members(members: DataFrame) -> DataFrame:
    """member_guid and person_guid (the least member_guid) of each person with several guids.

    Two rows are alike if they have the same birth date and their names, in lower case and without outer spaces,
    differ in at most a fifth of the longer one's characters. Likeness joins guids, also through others, and all
    rows of a guid belong together. Rows with a missing value are left out.
    """
    name = F.lower(F.concat_ws(" ", F.trim("first_name"), F.trim("last_name")))
    rows = (members.dropna(subset=["member_guid", "first_name", "last_name", "dob"])
            .select("member_guid", "dob", name.alias("name")).distinct())
    # One guid speaks for all that share a name and a birth date.
    names = rows.groupBy("dob", "name").agg(F.min("member_guid").alias("guid"))
    same = rows.join(names, ["dob", "name"]).select(F.col("member_guid").alias("a"), F.col("guid").alias("b"))

    short = (names.where((F.length("name") >= SHARE - 1) & (F.length("name") <= LONG))
             .mapInPandas(_pieces, "dob date, name string, guid string, own array<string>, possible array<string>"))
    side = [short.select("dob", F.explode(column).alias("piece"), F.struct("name", "guid").alias(as_))
            for column, as_ in (("own", "a"), ("possible", "b"))]
    near = side[0].join(side[1], ["dob", "piece"]).select("a", "b")
    long = names.where(F.length("name") > LONG).select("dob", F.struct("name", "guid").alias("a"))
    near = near.unionByName(long.join(names.select("dob", F.struct("name", "guid").alias("b")), "dob")
                            .where(F.length("b.name") <= F.length("a.name"))
                            .where(F.length("b.name") * SHARE >= F.length("a.name") * (SHARE - 1)).select("a", "b"))
    most = F.floor(F.greatest(F.length("a.name"), F.length("b.name")) / SHARE)
    alike = (near.where("a.guid <> b.guid").distinct().where(F.levenshtein("a.name", "b.name") <= most)
             .select(F.col("a.guid").alias("a"), F.col("b.guid").alias("b")))
    persons = materialize(components(same.unionByName(alike)), "persons")
    return persons.select(F.col("vertex").alias("member_guid"), F.col("component").alias("person_guid")).unionByName(
        persons.select(F.col("component").alias("member_guid"), F.col("component").alias("person_guid")).distinct())
