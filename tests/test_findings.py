"""Transfers, people, relations and clustered files against plain readings. All rows are made up."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal as D
from itertools import product

import pytest

from ledgerframe.operators.people import cuts, duplicate_members, own_pieces, possible_pieces
from ledgerframe.operators.relations import key_relations
from ledgerframe.operators.transfers import match_transfers
from ledgerframe.plans.clustering import file_ranges, write_clustered

DAY = date(2024, 2, 27)


def plain_transfers(checking, postings):
    known = {c for c, in checking}
    some = [(a, m, d) for a, m, d in postings if a in known and a and m and d]
    candidates = sorted(((q[2] - p[2]).days, p[2], p[0], q[0], i, j) for (i, p), (j, q) in product(enumerate(some), repeat=2)
                        if p[1] < 0 and p[1] == -q[1] and p[0] != q[0] and 0 <= (q[2] - p[2]).days <= 3)
    used, out = set(), Counter()
    for gap, day, account, other, i, j in candidates:
        if not used & {i, j}:
            used |= {i, j}
            out[account, other, some[j][1], day, day + timedelta(gap)] += 1
    return out


@pytest.mark.parametrize("seed,accounts,days", [(1, "abc", 9), (2, "ab", 2), (3, "abcdefgh", 5)])
def test_transfers(spark, seed, accounts, days):
    rng = random.Random(seed)
    postings = [(rng.choice([*accounts, "unknown", None]), rng.choice([D("5.00"), D("-5.00"), D("7.10"), D("-7.10"), D(0), None]),
                 rng.choice([DAY + timedelta(i) for i in range(days)] + [None])) for _ in range(260)]
    checking = [(a,) for a in accounts] + [(accounts[0],), (None,)]
    got = match_transfers(spark.createDataFrame(checking, "account_guid string"), spark.createDataFrame(
        postings, "account_guid string, transaction_amount decimal(38,2), post_date date"))
    assert Counter(map(tuple, got.collect())) == plain_transfers(checking, postings)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rng, name, times):
    for _ in range(times):
        i = rng.randrange(max(len(name), 1))
        name = name[:i] + rng.choice(["", "x", "é", name[i:i + 1] + "y"]) + name[i + 1:]
    return name


def test_names_that_are_alike_share_a_piece():
    rng = random.Random(4)
    for _ in range(3000):
        name = "".join(rng.choice("abc ") for _ in range(rng.randrange(5, 40)))
        other = edited(rng, name, rng.randrange(1, 6))
        longer, shorter = sorted((name, other), key=len, reverse=True)
        assert sum(size for _, size in cuts(len(longer))) == len(longer)
        if distance(longer, shorter) <= len(longer) // 5:
            assert possible_pieces(shorter) & set(own_pieces(longer))


def test_people(spark):
    rng = random.Random(9)
    rows = []
    for i in range(90):
        first, last = ("".join(rng.choice("abcdeé") for _ in range(rng.choice([2, 5, 8, 40]))) for _ in range(2))
        born = DAY + timedelta(rng.randrange(4))
        rows += [(f"g{i}", first, last, born), (f"h{i}", first.upper() + " ", edited(rng, last, rng.randrange(1, 4)), born)]
    rows += rows[:9] + [("g1", "Second", "Name", DAY), ("k", " second", "Nme", DAY), ("z", None, "Name", DAY), (None, "a", "b", DAY)]
    whole = [(g, f"{f.strip()} {n.strip()}".lower(), b) for g, f, n, b in rows if None not in (g, f, n, b)]
    person = {g: g for g, _, _ in whole}

    def top(g):
        while person[g] != g:
            g = person[g]
        return g

    for (g, a, born), (k, b, other) in product(whole, repeat=2):
        if born == other and distance(a, b) <= max(len(a), len(b)) // 5 and top(g) != top(k):
            low, high = sorted((top(g), top(k)))
            person[high] = low
    sizes = Counter(map(top, person))
    schema = "member_guid string, first_name string, last_name string, dob date"
    got = Counter(map(tuple, duplicate_members(spark.createDataFrame(rows, schema)).collect()))
    assert got == Counter((g, top(g)) for g in person if sizes[top(g)] > 1)


def test_relations(spark):
    rng = random.Random(6)
    ids = [f"k{i}" for i in range(60)]
    data = {"Parents": ([(i, D(n), D(n)) for n, i in enumerate(ids)] + [(None, None, None)], "ID string, a decimal(9,2), b decimal(9,1)"),
            "children": ([(rng.choice(ids + ["k1"] * 40), D(rng.randrange(60)), None) for _ in range(300)]
                         + [("K1 ", None, None)] * 20, "parent string, amount decimal(20,2), nothing string"),
            "strangers": ([(rng.choice(ids), "x") for _ in range(50)] + [("other", "x")] * 9, "parent string, same string")}
    tables = {name: spark.createDataFrame(*some) for name, some in data.items()}
    columns = {(n.lower(), f.name.lower()): (str(getattr(f.dataType, "scale", "text")), [r[i] for r in data[n][0] if r[i] is not None])
               for n, t in tables.items() for i, f in enumerate(t.schema.fields)}
    expected = set()
    for (c, (kind, values)), (k, (other, held)) in product(columns.items(), repeat=2):
        matched = sum(v in set(held) for v in values)
        if c != k and kind == other and values and held and len(set(held)) >= 0.9 * len(held) and matched >= 0.9 * len(values):
            expected.add((*c, *k, len(values), matched))
    got = [tuple(r) for r in key_relations(tables).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {g[:4] for g in got} == {("children", "parent", "parents", "id"), ("children", "amount", "parents", "a")}


@pytest.mark.parametrize("count", [0, 3, 64, 90, 20_000])
def test_clustered_files(spark, tmp_path, count):
    rng = random.Random(count)
    accounts = [f"a{rng.randrange(max(count // 20, 1)):05d}" for _ in range(count * 9 // 10)] + ["busy"] * (count - count * 9 // 10)
    rows = [(a if rng.random() > 0.01 else None, rng.randrange(9), DAY + timedelta(rng.randrange(900))) for a in accounts]
    table = spark.createDataFrame(rows, "account string, n int, day date")
    write_clustered(table, str(tmp_path / "t"), "account", "day")
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "t")).collect())) == Counter(rows)
    files = file_ranges(spark, str(tmp_path / "t"), "account", "day").collect()
    assert sum(f.rows for f in files) == count and len(files) >= min(count, 64)
    assert all(f.rows <= 4 * count / len(files) for f in files)
    if count > 1000:
        reads = defaultdict(list)
        for value in {a for a, _, _ in rows if a}:
            reads["account"].append(sum(f.first_least <= value <= f.first_most for f in files if f.first_least))
        for value in {d for _, _, d in rows}:
            reads["day"].append(sum(f.second_least <= value <= f.second_most for f in files))
        assert all(sum(r) / len(r) <= 3 * len(files) ** 0.5 for r in reads.values())
