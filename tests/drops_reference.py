"""A plain Python reading of the drop rules, used as the reference for the Spark loader."""

import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from csv_reference import parse_whole

MANIFEST = "INFORMATION_SCHEMA.csv"
TOKENS = {"NA", "N/A", "NaN", "NULL"}


def spark_type(text):
    t = re.sub(r"\s+", "", text or "").upper()
    if t == "VARCHAR":
        return "STRING"
    if t == "DATE":
        return "DATE"
    m = re.fullmatch(r"NUMERIC\(([0-9]{1,2}),([0-9]{1,2})\)", t)
    if m and 1 <= int(m.group(1)) <= 38 and int(m.group(2)) <= int(m.group(1)):
        return f"DECIMAL({int(m.group(1))},{int(m.group(2))})"
    return None


def cast(raw, t):
    """(value, failed) of field text for a Spark type text."""
    if raw == "" or (t != "STRING" and raw in TOKENS):
        return None, False
    if t == "STRING":
        return raw, False
    if t == "DATE":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
            return None, True
        try:
            return date.fromisoformat(raw), False
        except ValueError:
            return None, True
    p, s = map(int, re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", t).groups())
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", raw):
        return None, True
    v = Decimal(raw).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    if len(v.as_tuple().digits) > p and v != 0 or abs(v) >= Decimal(10) ** (p - s):
        return None, True
    return v, False


def analyse(lines):
    """Statuses and typed rows of every drop of a landing table given as (path, no, line)."""
    files = defaultdict(list)
    for path, _, line in sorted(lines, key=lambda r: (r[0], r[1])):
        files[path].append(line)
    drops, unfinished = defaultdict(dict), set()
    for path, ls in files.items():
        drop, name = re.match(r"^inbox/([^/]+)/(.*)$", path).groups()
        drops[drop][name], breaks_off = parse_whole(ls)
        if breaks_off:
            unfinished.add((drop, name))
            drops[drop][name].pop()
    report, rows = {}, defaultdict(list)
    for drop, fs in drops.items():
        man = fs.get(MANIFEST)
        valid = bool(man) and all(len(r[2]) == 5 for r in man) and (drop, MANIFEST) not in unfinished
        decl = defaultdict(list)
        if valid:
            seen = set()
            for rec_no, _, f in man[1:]:
                f = [x.strip() for x in f]
                try:
                    pos = int(f[2])
                except ValueError:
                    valid = False
                    break
                t = spark_type(f[4])
                key = (f[0].lower(), f[1].lower(), f[3].lower())
                if t is None or key in seen:
                    valid = False
                    break
                seen.add(key)
                decl[(f[0].lower(), f[1].lower())].append((pos, rec_no, f[3].lower(), t))
        if not valid:
            report[(drop, None, None)] = ("bad_manifest", None, None)
            continue
        by_lower = {}
        for name in sorted(fs):
            if name != MANIFEST:
                by_lower.setdefault(name.lower(), name)
        for (ns, table), cols in decl.items():
            cols = [(c, t) for _, _, c, t in sorted(cols)]
            name = by_lower.get(table + ".csv")
            if name is None:
                report[(drop, ns, table)] = ("missing", None, 0)
                continue
            recs = fs[name]
            if (drop, name) in unfinished:
                report[(drop, ns, table)] = ("malformed", max(len(recs) - 1, 0), 0)
                continue
            if len(recs) <= 1:
                report[(drop, ns, table)] = ("empty", 0, 0)
                continue
            header = [h.strip().lower() for h in recs[0][2]]
            idx = {c: header.index(c) for c, _ in cols if c in header}
            data = recs[1:]
            status = "ok"
            if any(len(r[2]) != len(header) for r in data) or not idx:
                status = "malformed"
            typed = []
            for rec_no, _, f in data:
                if status != "ok":
                    break
                out = {}
                for c, t in cols:
                    if c in idx:
                        v, bad = cast(f[idx[c]], t)
                        if bad:
                            status = "malformed"
                        out[c] = v
                    else:
                        out[c] = None
                typed.append((rec_no - 1, out))
            report[(drop, ns, table)] = (status, len(data), len(data) if status == "ok" else 0)
            if status == "ok":
                rows[(ns, table)].extend((drop, n, o) for n, o in typed)
    return report, rows
