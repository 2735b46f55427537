"""Plain Python readings of what successive drops do to tables, attributes and names."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal


def text_of(value):
    if isinstance(value, Decimal):
        return format(value, "f")
    return value.isoformat() if isinstance(value, date) else value


def changes(report, rows):
    """Copies that each drop adds to (positive) or removes from each table, by row text."""
    declared, held = defaultdict(set), defaultdict(lambda: defaultdict(Counter))
    for drop, namespace, _ in report:
        if namespace is not None:
            declared[drop].add(namespace)
    loaded = defaultdict(Counter)
    for (namespace, table), some in rows.items():
        for drop, _, values in some:
            texts = sorted((c, text_of(v)) for c, v in values.items() if v is not None)
            loaded[drop, namespace, table][tuple(f"{c}={v}" for c, v in texts)] += 1
    out = {}
    for drop in sorted(declared):
        for namespace in declared[drop]:
            tables = {t for _, n, t in loaded if n == namespace}
            for table in tables:
                before, after = held[namespace][table], loaded[drop, namespace, table]
                for fields in before | after:
                    if after[fields] != before[fields]:
                        out[drop, namespace, table, fields] = after[fields] - before[fields]
                held[namespace][table] = after
    return out


def current(rows, key):
    """(key, drop, record number) of the rows of the greatest drop that has each key."""
    greatest = {}
    for drop, _, values in rows:
        if values[key] is not None:
            greatest[values[key]] = max(drop, greatest.get(values[key], ""))
    return {(v[key], drop, n) for drop, n, v in rows if v[key] is not None and greatest[v[key]] == drop}


def named_postings(postings, accounts, members):
    """(drop, record number, owner, version, first name, last name) of every posting and owner."""
    owners, versions = defaultdict(set), defaultdict(list)
    for _, _, a in accounts:
        if a["account_guid"] is not None and a["member_guid"] is not None:
            owners[a["account_guid"]].add(a["member_guid"])
    for drop, _, m in sorted(members, key=lambda r: (r[0], -r[1])):
        known, values = versions[m["member_guid"]], (m["first_name"], m["last_name"], m["dob"])
        if known and known[-1][0] == drop or m["member_guid"] is None:
            continue
        known.append((drop, values))
    out = []
    for drop, n, p in postings:
        for owner in owners.get(p["account_guid"]) or [None]:
            best, number, before = (None, None, None), 0, object()
            for since, values in versions.get(owner, []):
                if values != before:
                    number, before = number + 1, values
                    if p["post_date"] is not None and since[:10] <= p["post_date"].isoformat():
                        best = number, *values[:2]
            out.append((drop, n, owner, *best))
    return out


def standing_reports(members, accounts, checking, loans, postings):
    """The three reports, (report, first name, last name, amount), on the newest row of every guid."""
    def newest(rows, key):
        return {v[key]: v for _, _, v in sorted(rows, key=lambda r: r[:2]) if v[key] is not None}

    people, owners = newest(members, "member_guid"), newest(accounts, "account_guid")
    net = defaultdict(Decimal)
    for _, _, p in postings:
        net[p["account_guid"]] += p["transaction_amount"] or 0
    out, assets = Counter(), None
    for report, rows, opening in (("overdrawn", checking, "starting_balance"), ("overpaid", loans, "starting_debt")):
        for guid, row in newest(rows, "account_guid").items():
            if row[opening] is None:
                continue
            balance = row[opening] + net[guid]
            owner = people.get(owners.get(guid, {}).get("member_guid"))
            if balance < 0 and owner:
                amount = balance if report == "overdrawn" else -balance
                out[report, owner["first_name"], owner["last_name"], amount] += 1
            if balance > 0 and report == "overpaid":
                assets = (assets or 0) + balance
    return out + Counter({("assets", None, None, assets): 1})
